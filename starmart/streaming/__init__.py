"""Structured Streaming jobs: continuous staging ingest and running daily totals."""
