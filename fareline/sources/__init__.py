"""Readers and writers: landed raw batches, the API request log, the zone lookup, published tables."""
