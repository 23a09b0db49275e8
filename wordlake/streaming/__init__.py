"""Structured Streaming jobs over trace files landing in a folder."""
