"""Streaming versions of the ingest and tone jobs."""
