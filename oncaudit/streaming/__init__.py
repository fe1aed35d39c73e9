"""Structured Streaming jobs over arriving list answers, and the status upsert."""
