"""Maintenance, data quality checks and derived tables for the quote archive."""
