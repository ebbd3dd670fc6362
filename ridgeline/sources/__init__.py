"""Readers and writers: Parquet tables, delimited files, archives and JSON."""
