"""Structured Streaming jobs that update campaign tables incrementally as orders arrive."""
