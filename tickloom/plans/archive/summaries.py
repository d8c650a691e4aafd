"""Approximate summaries of the archive: a stratified sample, HyperLogLog sketches and quantile estimates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import is_finite
from tickloom.operators.picking import last_per, top_n_per_group
from tickloom.operators.usable import filter_valid_symbols
from tickloom.plans.history import with_quote_date
from tickloom.schemas import ARCHIVE_FIELDS, ARCHIVE_KEYS, SNAPSHOT_KEYS
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize, new_scratch_path

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# 2^14 registers: about 16 kB per day, with a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def sample_snapshots(history: DataFrame, per_feed: int = 3) -> DataFrame:
    """Return all rows of up to `per_feed` snapshots per feed, with a sampling `weight` to scale up to feed totals.

    Snapshots are selected by a hash of their key, so the sample is deterministic.
    """
    snapshots = history.select(*SNAPSHOT_KEYS).distinct()
    key_hash = F.sha2(F.concat_ws(":", "feed_id", F.unix_micros("snapshot_ts")), 256)
    weights = snapshots.groupBy("feed_id").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_feed))).alias("weight")
    )
    sampled = materialize(
        top_n_per_group(snapshots, ["feed_id"], [key_hash], per_feed).join(
            weights, "feed_id"
        ),
        "chosen-snapshots",
    )
    rows = history.join(sampled, list(SNAPSHOT_KEYS)).select(
        *ARCHIVE_KEYS, *ARCHIVE_FIELDS, "weight"
    )
    return materialize(rows, "sampled-rows").dropDuplicates(list(ARCHIVE_KEYS))


def store_symbol_sketches(history: DataFrame, path: str) -> DataFrame:
    """Append each day's row count and a mergeable HyperLogLog `sketch` of its symbols to `path`.

    Storage is append-only. Return the latest sketch for every stored day.
    """
    # Hash the symbols first, because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_SIZE_LOG2)
    daily_sketches = (
        with_quote_date(filter_valid_symbols(history))
        .groupBy("quote_date")
        .agg(
            F.count("*").alias("n_rows"),
            sketch.alias("sketch"),
            F.current_timestamp().alias("made_at"),
        )
    )
    daily_sketches.write.mode("append").parquet(path)
    return last_per(
        history.sparkSession.read.schema(daily_sketches.schema).parquet(path),
        ["quote_date"],
        ["made_at"],
    )


def estimate_distinct_symbols(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbol counts per day, per week and overall by merging the daily sketches."""
    periods_expr = "stack(3, 'day', quote_date, 'week', trunc(quote_date, 'week'), 'all', NULL) AS (grain, period)"
    return (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(
            F.expr("coalesce(period, min(quote_date)) AS period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_symbols"),
        )
        .drop("period")
    )


def estimate_move_quantiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of all finite percentage moves, using one sketch per day."""
    estimates = F.percentile_approx(
        "changes_percentage", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_quote_date(history.filter(is_finite("changes_percentage")))
        .groupBy("quote_date")
        .agg(
            F.count("*").alias("n_values"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("percentile_no", "move_estimate"))
        .select("quote_date", "percentile_no", "n_values", "move_estimate")
    )


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of three complete snapshots per feed for previewing the data."""
    return sample_snapshots(read_history(spark, data_dir))


def distinct_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols across feeds per day, per week and overall."""
    return estimate_distinct_symbols(
        store_symbol_sketches(
            read_history(spark, data_dir), new_scratch_path(spark, "sketches")
        )
    )


def move_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distribution of percentage moves to help identify outliers."""
    return estimate_move_quantiles(read_history(spark, data_dir))
