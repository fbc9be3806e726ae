"""Readers and writers: Parquet tables, CSV and JSON-lines files, and shared scratch space."""
