"""Data quality checks for input data and releases."""
