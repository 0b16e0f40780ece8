"""Structured Streaming jobs that consume the change feed."""
