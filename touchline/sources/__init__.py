"""Readers and writers for input datasets, landing files, Parquet tables and SQL databases."""
