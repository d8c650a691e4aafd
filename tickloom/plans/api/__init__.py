"""Reports on quote API requests and responses."""
