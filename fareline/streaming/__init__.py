"""Structured Streaming jobs: landed raw batches to silver, running rule and hourly counts, API page ingest."""
