"""Batch jobs that read, audit and repair topic messages."""
