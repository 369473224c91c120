"""DataFrame-to-DataFrame steps; none of them collects table data to the driver."""
