"""Structured Streaming jobs over the feed: live window counts and ingest."""
