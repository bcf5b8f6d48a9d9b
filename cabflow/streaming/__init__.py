"""Structured Streaming jobs over trip events and rider requests."""
