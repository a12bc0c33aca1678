"""Data quality checks for the loaded tables."""
