"""Filters for quotes that are valid for calculations. Feeds send nulls, NaN and invalid prices, and all are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.values import is_finite, is_valid_price


def filter_valid_symbols(quotes: DataFrame) -> DataFrame:
    return quotes.filter("symbol IS NOT NULL")


def filter_valid_prices(quotes: DataFrame) -> DataFrame:
    """Keep quotes that have a symbol and a finite, positive price."""
    return filter_valid_symbols(quotes).filter(is_valid_price("price"))


def filter_valid_moves(quotes: DataFrame) -> DataFrame:
    """Keep archived quotes that have a symbol and a finite percentage change."""
    return filter_valid_symbols(quotes).filter(is_finite("changes_percentage"))
