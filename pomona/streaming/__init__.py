"""Structured Streaming jobs over an arriving photo listing."""
