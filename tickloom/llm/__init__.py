"""Text preprocessing for language-model training: filtering, deduplication, scanning, formatting and packing.

Nothing else in the library depends on this package.
"""
