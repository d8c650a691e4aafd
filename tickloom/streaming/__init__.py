"""Structured Streaming jobs that consume the quote topics."""
