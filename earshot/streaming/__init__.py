"""Structured Streaming ingestion of landed responses into the warehouse."""
