"""Structured Streaming jobs. Each runs continuously or processes the available input and stops."""
