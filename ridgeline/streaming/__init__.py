"""Structured Streaming jobs: incremental log ingest, hourly status counts, booking revenue."""
