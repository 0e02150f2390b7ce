"""Structured Streaming versions of the ingest, running counts and the report."""
