"""Mergeable OHLC (open, high, low, close) bars, so a late-arriving quote can still update any of the four prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAR_SCHEMA = "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, n_quotes BIGINT"
BAR_ORDER_COLUMNS = ("opened_by", "closed_by")


def quotes_to_bars(
    quotes: DataFrame, keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Convert each quote to a single-quote bar, with its `order` sort key in `opened_by` and `closed_by`."""
    price_cols = (
        F.col("price").alias(f"{prefix}_price")
        for prefix in ("open", "high", "low", "close")
    )
    order_cols = (F.struct(*order).alias(name) for name in BAR_ORDER_COLUMNS)
    return quotes.select(*keys, *price_cols, F.expr("1L AS n_quotes"), *order_cols)


def merge_bars(bars: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Merge bars into one per key, also computing any `extra_aggs`."""
    return bars.groupBy(*keys).agg(
        F.expr("min_by(open_price, opened_by) AS open_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max_by(close_price, closed_by) AS close_price"),
        F.expr("sum(n_quotes) AS n_quotes"),
        F.expr("min(opened_by) AS opened_by"),
        F.expr("max(closed_by) AS closed_by"),
        *extra_aggs,
    )
