"""Select the first, last or top N rows per group. Each task reduces its own rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the minimum `order` in each group."""
    return _select_row_per_group(rows, keys, order, F.min_by)


def last_per(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the full row with the maximum `order` in each group."""
    return _select_row_per_group(rows, keys, order, F.max_by)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the 1-based row number as `place`.

    Spark applies the limit before the shuffle when `n` is at most 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _select_row_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return selected.select(*keys, "_row.*")
