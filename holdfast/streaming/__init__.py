"""Structured Streaming jobs that update tables incrementally. Late-arriving rows are never dropped."""
