"""The rating feed read as a stream, and the exactly-once file loader."""
