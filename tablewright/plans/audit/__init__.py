"""Data quality checks across multiple tables."""
