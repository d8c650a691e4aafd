"""Data sources: HTTP endpoints, message topics and stored tables."""
