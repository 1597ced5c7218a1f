"""Structured Streaming jobs over the deal feed."""
