"""Structured Streaming jobs over the app event log."""
