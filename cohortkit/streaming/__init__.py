"""Incremental (streaming) ingest jobs."""
