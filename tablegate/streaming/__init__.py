"""Structured Streaming versions of the curation, routing and merge jobs."""
