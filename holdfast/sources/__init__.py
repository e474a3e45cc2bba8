"""Data sources and sinks: files, databases, published tables and scratch storage."""
