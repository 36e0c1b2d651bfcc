"""Incremental ingest of landing edge files with Structured Streaming."""
