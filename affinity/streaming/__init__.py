"""Structured Streaming jobs over the feedback feeds."""
