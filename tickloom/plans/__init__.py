"""Batch jobs over the stored tables. The `.sql` files are equivalent DuckDB queries that tests compare against."""
