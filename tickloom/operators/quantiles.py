"""Exact order statistics of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are about 0.1 percent wide, which bounds their number regardless of value cardinality.
_BUCKETS_PER_LOG_UNIT = 1000


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **ranks: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's `n_values` and, for each `name=rank`, the value at 1-based position `rank(n_values)`.

    Values must be finite and keys non-null. A histogram with narrow buckets locates the bucket
    containing each rank, so only that bucket's distinct values are sorted.
    """
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    histogram = df.groupBy(*keys, value_col).count().withColumn("band", bucket)
    positions = {name: rank(F.col("n_values")) for name, rank in ranks.items()}

    group_window = Window.partitionBy(*keys)
    buckets = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn("through_band", F.sum("in_band").over(group_window.orderBy("band")))
        .withColumns(
            {
                "before_band": F.expr("through_band - in_band"),
                "n_values": F.sum("in_band").over(group_window),
            }
        )
    )
    contains_rank = (
        position.between(F.col("before_band") + 1, F.col("through_band"))
        for position in positions.values()
    )
    cumulative_count = F.col("before_band") + F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    rank_aggs = (
        F.min(F.when(F.col("through_value") >= position, F.col(value_col))).alias(name)
        for name, position in positions.items()
    )
    return (
        histogram.join(buckets.filter(reduce(or_, contains_rank)), [*keys, "band"])
        .withColumn("through_value", cumulative_count)
        .groupBy(*keys, "n_values")
        .agg(*rank_aggs)
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_values` and the exact `median` per group, averaging the two middle values for an even count."""
    middle_values = values_at_ranks(
        df,
        keys,
        value_col,
        lower=lambda n: F.ceil(n / 2),
        upper=lambda n: F.floor(n / 2) + 1,
    )
    return middle_values.selectExpr(
        *keys, "n_values", "IF(lower = upper, lower, lower / 2 + upper / 2) AS median"
    )
