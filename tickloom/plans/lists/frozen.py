"""Detection of stale feeds, which keep responding with unchanged prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, is_market_open, seconds_between
from tickloom.operators.ordered import merge_runs
from tickloom.plans.history import get_distinct_ticks, snapshot_ordering
from tickloom.schemas import SNAPSHOT_KEYS
from tickloom.sources.tables import read_history


def find_stale_periods(
    history: DataFrame, min_snapshots: int = 3, min_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find long runs of a feed's snapshots with identical symbols, positions and prices during trading hours.

    A stale feed passes all checks on its API calls and values. Snapshots outside trading hours or
    without a valid price are ignored and do not end a run.
    """

    def is_unchanged(window: WindowSpec) -> Column:
        return F.lag("content").over(window) == F.col("content")

    snapshots = (
        get_distinct_ticks(history.filter(is_market_open("snapshot_ts")))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.bit_xor(F.xxhash64("list_pos", "symbol", "price")).alias("content"),
            F.count("*").alias("n_quotes"),
        )
        .selectExpr("*", "snapshot_ts AS last_ts", "1L AS n_snapshots")
    )
    merge_aggs = {
        "snapshot_ts": F.min,
        "last_ts": F.max,
        "n_snapshots": F.sum,
        "n_quotes": F.min,
        "content": F.min,
    }
    return (
        merge_runs(snapshots, snapshot_ordering(), is_unchanged, merge_aggs)
        .filter(
            (F.col("n_snapshots") >= min_snapshots)
            & (seconds_between("snapshot_ts", "last_ts") >= min_seconds)
        )
        .selectExpr(
            "feed_id", "snapshot_ts AS first_ts", "last_ts", "n_snapshots", "n_quotes"
        )
    )


def frozen_feed_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an archived feed sent at least three identical snapshots over ten or more minutes of trading."""
    return find_stale_periods(read_history(spark, data_dir))
