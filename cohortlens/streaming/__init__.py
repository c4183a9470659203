"""Structured Streaming jobs over the key-event stream."""
