"""Readers and writers: Parquet table folders, JSON feeds, CSV extracts, JDBC."""
