"""Readers and writers for files, databases and groups of Parquet tables."""
