"""Continuous jobs over responses as they land (Structured Streaming)."""
