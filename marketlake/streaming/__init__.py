"""Structured Streaming jobs that incrementally update lake tables and accept arbitrarily late data."""
