"""Structured Streaming jobs: the weather consumers, the cache view and the report streams."""
