"""Structured Streaming jobs and the incremental order-fact merge."""
