"""Time series and statistics of prices and daily moves."""
