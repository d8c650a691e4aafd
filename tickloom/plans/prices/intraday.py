"""Intraday price series, combined across all feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, add_seconds, slot_start, time_slot, utc_date
from tickloom.operators.lookups import lookup_join
from tickloom.operators.picking import first_per_group, last_per
from tickloom.operators.smoothing import with_exponential_means
from tickloom.operators.trailing import compute_rolling_stats
from tickloom.plans.history import with_quote_date, get_distinct_ticks, get_ticks
from tickloom.schemas import ARCHIVE_ORDER
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize


def compute_rolling_price_stats(
    history: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Compute the mean, min and max price over the trailing `window_seconds` for each symbol and quote timestamp."""
    stats = compute_rolling_stats(
        get_distinct_ticks(history), ["symbol"], "snapshot_ts", "price", window_seconds
    )
    return stats.withColumnsRenamed(
        {"n": "n_quotes", "mean": "mean_price", "low": "min_price", "high": "max_price"}
    )


def resample_hourly(history: DataFrame) -> DataFrame:
    """Resample to one row per hour between each symbol's first and last quote of a day, forward-filling gaps."""
    hourly = (
        with_quote_date(get_distinct_ticks(history))
        .groupBy(
            "symbol", "quote_date", time_slot("snapshot_ts", HOUR).alias("quoted_hour")
        )
        .agg(
            F.count("*").alias("n_quotes"),
            F.max(F.struct(*ARCHIVE_ORDER, "price")).alias("last"),
        )
    )
    next_quoted_hour = F.lead("quoted_hour").over(
        Window.partitionBy("symbol", "quote_date").orderBy("quoted_hour")
    )
    return (
        hourly.withColumn(
            "stands_until", F.coalesce(next_quoted_hour - 1, "quoted_hour")
        )
        .withColumn("hour", F.explode(F.sequence("quoted_hour", "stands_until")))
        .select(
            "symbol",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            F.expr("IF(hour = quoted_hour, n_quotes, 0) AS n_quotes"),
            "last.price",
            F.expr("last.snapshot_ts AS quoted_at"),
        )
    )


def find_trends(
    history: DataFrame, fast_span: int = 12, slow_span: int = 26, margin: float = 0.001
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of hourly closes, the trend and its turning points.

    The trend is `up` or `down` when the fast EMA differs from the slow EMA by more than the relative `margin`.
    """
    hourly = get_ticks(history).withColumn(
        "hour_start", slot_start("snapshot_ts", HOUR)
    )
    last_ticks = last_per(hourly, ["symbol", "hour_start"], ARCHIVE_ORDER)
    closes = last_ticks.selectExpr("symbol", "hour_start", "price AS close_price")
    spans = {"ema_fast": fast_span, "ema_slow": slow_span}
    smoothed = with_exponential_means(
        closes, "symbol", "hour_start", "close_price", **spans
    )
    trend = (
        F.when(F.col("ema_fast") > F.col("ema_slow") * (1 + margin), "up")
        .when(F.col("ema_fast") < F.col("ema_slow") * (1 - margin), "down")
        .otherwise("flat")
    )
    prev_trend = F.lag("trend").over(Window.partitionBy("symbol").orderBy("hour_start"))
    return smoothed.withColumn("trend", trend).withColumn(
        "turned", F.coalesce(prev_trend, "trend") != F.col("trend")
    )


def compute_forward_returns(
    history: DataFrame, horizons: Sequence[int] = (1, 24)
) -> DataFrame:
    """Compare each symbol's first quote of a day with its first quote one to two horizons (in hours) later.

    The join key is symbol and day, so each quote is checked only against the few search ranges covering its day.
    """
    entry_keys = ["symbol", "quote_date", "horizon_hours"]
    quotes = get_ticks(history)
    first_quotes = materialize(
        first_per_group(
            with_quote_date(quotes), ["symbol", "quote_date"], ARCHIVE_ORDER
        ),
        "first-quotes",
    )
    per_horizon = first_quotes.withColumn(
        "horizon_hours", F.explode(F.lit(list(horizons)))
    )
    entries = per_horizon.selectExpr(
        *entry_keys, "snapshot_ts AS entry_ts", "price AS entry_price"
    )
    horizon = F.col("horizon_hours") * HOUR
    search_ranges = entries.withColumns(
        {
            "opens": add_seconds("entry_ts", horizon),
            "closes": add_seconds("entry_ts", horizon * 2),
        }
    )
    ranges_by_day = search_ranges.withColumn(
        "day", F.explode(F.sequence(utc_date("opens"), utc_date("closes")))
    )
    candidates = lookup_join(
        quotes.withColumn("day", utc_date("snapshot_ts")),
        ranges_by_day,
        ["symbol", "day"],
        salt=ARCHIVE_ORDER,
    )
    in_range = candidates.filter("snapshot_ts >= opens AND snapshot_ts < closes")
    exit_quotes = first_per_group(
        in_range.select(*entry_keys, *ARCHIVE_ORDER, "price"), entry_keys, ARCHIVE_ORDER
    )
    return entries.join(exit_quotes, entry_keys, "left").selectExpr(
        *entries.columns,
        "snapshot_ts AS later_ts",
        "price AS later_price",
        "price / entry_price AS price_ratio",
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean, min and max price over the trailing hour."""
    return compute_rolling_price_stats(read_history(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular quotes to a regular hourly series per symbol."""
    return resample_hourly(read_history(spark, data_dir))


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each symbol's hourly trend and its turning points from fast and slow moving averages."""
    return find_trends(read_history(spark, data_dir))


def returns_after_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-hour and one-day forward returns from each symbol's first quote of the day."""
    return compute_forward_returns(read_history(spark, data_dir))
