"""Structured Streaming ingestion of line tables."""
