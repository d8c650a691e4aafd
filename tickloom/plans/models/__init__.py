"""Models trained on the archive."""
