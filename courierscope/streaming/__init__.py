"""Structured Streaming jobs over the order topic."""
