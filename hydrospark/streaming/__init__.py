"""Structured Streaming jobs over the reading and model feeds."""
