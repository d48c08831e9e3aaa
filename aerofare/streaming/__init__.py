"""Structured Streaming jobs over arriving price requests."""
