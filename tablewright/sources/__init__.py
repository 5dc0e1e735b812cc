"""Readers for Parquet tables and incoming CSV files, and writers for job outputs."""
