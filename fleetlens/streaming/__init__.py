"""Structured Streaming jobs over the ping feed."""
