"""Structured Streaming jobs: box-score ingest, running team records and rating pages."""
