"""Structured Streaming versions of the ingestion and the incremental reports."""
