"""Structured Streaming jobs over the submission and request logs."""
