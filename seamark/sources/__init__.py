"""Readers and writers for Parquet tables, CSV files, batched tables and databases."""
