"""Structured Streaming jobs over landing deliveries and requests."""
