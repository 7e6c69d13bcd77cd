"""Readers: stored Parquet tables and landing CSV files."""
