"""Structured Streaming jobs that keep cleaned lines, daily revenue and monitoring current."""
