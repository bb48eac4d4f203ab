"""Structured Streaming versions of the ingest and load jobs."""
