"""Structured Streaming jobs over the accident table and the revision feed."""
