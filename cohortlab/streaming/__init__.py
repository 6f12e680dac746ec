"""Structured Streaming jobs over the app event and payment feeds."""
