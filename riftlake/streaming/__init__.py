"""Incremental ingest of bronze documents with Structured Streaming."""
