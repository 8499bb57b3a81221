"""Structured Streaming jobs over arriving delivery batches."""
