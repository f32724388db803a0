"""Readers and writers for CSV files, passenger tables and updatable Parquet tables."""
