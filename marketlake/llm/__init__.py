"""Prepare LLM training data from a raw text corpus. Nothing else in the library depends on this package."""
