"""List membership per feed: entries, exits and streaks. Each symbol is counted once per snapshot."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    merge_adjacent,
    merge_runs,
    with_lag,
    with_running_aggregates,
)
from tickloom.operators.picking import top_n_per_group
from tickloom.plans.history import (
    compare_lists,
    with_quote_date,
    get_list_members,
    get_list_snapshots,
    snapshot_ordering,
)
from tickloom.plans.lists.stretches import SEGMENT_KEYS, FeedSegments
from tickloom.schemas import SNAPSHOT_KEYS
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize


def find_membership_changes(history: DataFrame) -> DataFrame:
    """Find symbols present in exactly one of two consecutive snapshots of a feed."""
    snapshot_pairs = with_lag(
        get_list_snapshots(history), snapshot_ordering(), previous_ts="snapshot_ts"
    ).dropna()
    compared = compare_lists(history, snapshot_pairs, "previous_ts", "snapshot_ts")
    return compared.filter("earlier_pos IS NULL OR later_pos IS NULL").selectExpr(
        *SNAPSHOT_KEYS,
        "symbol",
        "previous_ts",
        "IF(earlier_pos IS NULL, 'entered', 'left') AS movement",
        "coalesce(earlier_pos, later_pos) AS list_pos",
    )


def find_streaks(history: DataFrame) -> DataFrame:
    """Find each maximal run of a feed's consecutive snapshots that contain a symbol, regardless of time gaps.

    The archive is shuffled once, by feed and time segment. Runs are found within each segment, and only those
    that touch a segment boundary are shuffled again, to be merged with runs in adjacent segments.
    """

    def is_consecutive(window: WindowSpec) -> Column:
        return F.col("first_no") == F.lag("last_no").over(window) + 1

    snapshots = materialize(get_list_snapshots(history, sized=True), "snapshots")
    segments = FeedSegments(snapshots)
    appearances = (
        get_list_members(segments.shuffle(history), "stretch")
        .withColumn(
            "no_in_stretch",
            F.dense_rank().over(
                Window.partitionBy(*SEGMENT_KEYS).orderBy("snapshot_ts")
            ),
        )
        .selectExpr(
            *SEGMENT_KEYS,
            "symbol",
            "no_in_stretch AS first_no",
            "no_in_stretch AS last_no",
            "snapshot_ts AS first_ts",
            "snapshot_ts AS last_ts",
            "list_pos AS best_pos",
        )
    )
    merge_aggs = {
        "first_no": F.min,
        "last_no": F.max,
        "first_ts": F.min,
        "last_ts": F.max,
        "best_pos": F.min,
    }
    at_boundary = F.expr(
        "(first_no = 1 AND n_before > 0) OR (last_ts = stretch_end AND stretch_end < feed_end)"
    )
    segment_runs = (
        merge_adjacent(
            appearances,
            [*SEGMENT_KEYS, "symbol"],
            ["first_no"],
            is_consecutive,
            merge_aggs,
        )
        .join(
            _compute_segment_offsets(segments.label(snapshots)).hint("shuffle_hash"),
            list(SEGMENT_KEYS),
        )
        .withColumn("at_seam", at_boundary)
        .withColumns(
            {
                "first_no": F.expr("n_before + first_no"),
                "last_no": F.expr("n_before + last_no"),
            }
        )
        .withColumn("ongoing", F.expr("last_ts = feed_end"))
        .select("feed_id", "symbol", *merge_aggs, "ongoing", "at_seam")
    )
    runs = materialize(segment_runs, "runs")
    run_ordering = Ordering.by_number(["feed_id", "symbol"], "first_no")
    merged = merge_runs(
        runs.filter("at_seam"),
        run_ordering,
        is_consecutive,
        merge_aggs | {"ongoing": F.max},
    )
    return merged.unionByName(runs.filter("NOT at_seam").drop("at_seam")).selectExpr(
        "feed_id",
        "symbol",
        "first_ts",
        "last_ts",
        "last_no - first_no + 1 AS n_snapshots",
        "best_pos",
        "ongoing",
    )


def _compute_segment_offsets(snapshots: DataFrame) -> DataFrame:
    """Compute each segment's snapshot offset (`n_before`), end time (`stretch_end`) and feed end time (`feed_end`)."""
    segment_ordering = replace(snapshot_ordering(), slice=F.col("stretch"))
    return (
        with_running_aggregates(
            snapshots, segment_ordering, snapshot_no=RunningAggregate.count()
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(
            F.expr("min(snapshot_no) - 1 AS n_before"),
            F.max("snapshot_ts").alias("stretch_end"),
        )
        .withColumn(
            "feed_end", F.max("stretch_end").over(Window.partitionBy("feed_id"))
        )
    )


def rank_most_listed(history: DataFrame, places: int = 20) -> DataFrame:
    """Rank each day's most frequently listed symbols, breaking ties by descending feed count, then by symbol."""
    totals = (
        with_quote_date(get_list_snapshots(history))
        .groupBy("quote_date")
        .agg(F.count("*").alias("day_snapshots"))
    )
    counts = (
        with_quote_date(get_list_members(history))
        .groupBy("quote_date", "symbol")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.count_distinct("feed_id").alias("n_feeds"),
        )
    )
    top_symbols = top_n_per_group(
        counts,
        ["quote_date"],
        [F.desc("n_snapshots"), F.desc("n_feeds"), "symbol"],
        places,
    )
    return top_symbols.join(totals, "quote_date").selectExpr(
        "quote_date",
        "place",
        "symbol",
        "n_snapshots",
        "n_feeds",
        "n_snapshots / day_snapshots AS snapshot_share",
    )


def list_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that entered or left a feed's list between consecutive snapshots."""
    return find_membership_changes(read_history(spark, data_dir))


def list_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of consecutive appearances on a feed's list."""
    return find_streaks(read_history(spark, data_dir))


def most_listed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's twenty most frequently listed symbols across all feeds."""
    return rank_most_listed(read_history(spark, data_dir))
