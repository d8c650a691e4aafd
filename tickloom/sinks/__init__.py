"""Batch sinks. Every persistent sink is idempotent: it skips or overwrites a replayed batch."""
