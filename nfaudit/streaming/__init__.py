"""Structured Streaming ingestion of landing files as they arrive."""
