"""Structured Streaming jobs over landed replies and the raw layer."""
