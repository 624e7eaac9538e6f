"""Incremental feed ingest and landing de-duplication with Structured Streaming."""
