"""Readers and writers for Parquet directories, SQLite archives, CSV exports and stored stage outputs."""
