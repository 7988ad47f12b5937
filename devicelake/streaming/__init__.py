"""Structured Streaming jobs: ingest into the stored table and live reports."""
