"""Tickloom turns JSON quote feeds into typed tables, streams and reports on Spark."""

__version__ = "0.1.0"
