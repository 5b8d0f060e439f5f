"""Structured Streaming versions of the vector and search jobs."""
