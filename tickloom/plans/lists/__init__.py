"""Analysis of symbol lists: membership, streaks and co-occurrence."""
