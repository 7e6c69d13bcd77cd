"""Structured Streaming jobs of the sales mart."""
