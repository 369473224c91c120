"""Reading the raw inputs and writing the loaded tables."""
