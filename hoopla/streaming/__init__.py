"""Structured Streaming jobs over feed pages as they land."""
