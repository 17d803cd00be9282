"""Incremental versions of the ingest and lookup jobs on Structured Streaming."""
