"""Incremental ingestion of the interaction feed with Structured Streaming."""
