"""Data quality checks for the keys, dimensions and chart of accounts that the reports depend on."""
