"""Structured Streaming jobs. Each takes a streaming DataFrame from either a live topic or a replayed table."""
