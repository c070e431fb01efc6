"""Structured Streaming queries over the order feed."""
