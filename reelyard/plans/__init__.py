"""Jobs a data team runs: the full load, the reports and the summaries."""
