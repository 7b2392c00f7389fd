"""Structured Streaming jobs. Each takes a streaming DataFrame and returns the running query."""
