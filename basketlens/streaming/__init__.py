"""Structured Streaming ingestion of delivered order files and incrementally kept tables."""
