"""Per-symbol aggregations of live quotes over tumbling, sliding and session windows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MINUTE, add_seconds, slot_start, time_slot
from tickloom.functions.values import is_finite
from tickloom.operators.bars import (
    BAR_SCHEMA,
    BAR_ORDER_COLUMNS,
    merge_bars,
    quotes_to_bars,
)
from tickloom.operators.ordered import merge_adjacent
from tickloom.operators.records import parse_message_records
from tickloom.operators.usable import filter_valid_prices, filter_valid_symbols
from tickloom.schemas import LIVE_ORDER, PRICE_SCHEMA
from tickloom.sinks.upsert import UpsertTable
from tickloom.streaming.jobs import UpsertJob


@dataclass
class PriceBars(UpsertJob):
    """Compute OHLC bars per symbol over UTC-aligned tumbling windows of `bar_seconds`."""

    bar_seconds: int = 5 * MINUTE

    def open_table(self) -> UpsertTable:
        sort_key_type = "STRUCT<msg_timestamp TIMESTAMP, msg_partition INT, msg_offset BIGINT, list_pos INT>"
        schema = f"symbol STRING, bar_start TIMESTAMP, {BAR_SCHEMA}, opened_by {sort_key_type}, closed_by {sort_key_type}"
        return self.table_by_time("bars", schema, "bar_start", self.combine)

    def prepare(self, source: DataFrame) -> DataFrame:
        quotes = filter_valid_prices(
            parse_message_records(source, PRICE_SCHEMA, LIVE_ORDER)
        )
        bar_start = slot_start("msg_timestamp", self.bar_seconds).alias("bar_start")
        return quotes_to_bars(quotes, ["symbol", bar_start], LIVE_ORDER)

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_bars(df, ["symbol", "bar_start"])

    def read(self) -> DataFrame:
        return self.table.read().drop(*BAR_ORDER_COLUMNS)


@dataclass
class SlidingPriceStats(UpsertJob):
    """Compute the mean, range and population standard deviation of each symbol's prices over sliding windows."""

    slide_seconds: int = 6 * MINUTE
    slides_per_window: int = 5

    def open_table(self) -> UpsertTable:
        schema = (
            "symbol STRING, window_start TIMESTAMP, n_quotes BIGINT, "
            "mean_price DOUBLE, min_price DOUBLE, max_price DOUBLE, variance DOUBLE"
        )
        return self.table_by_time("windows", schema, "window_start", self.combine)

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid_prices(
            parse_message_records(source, PRICE_SCHEMA, ["msg_timestamp"])
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Pre-aggregate quotes per slide interval, so only the aggregates are exploded into overlapping windows."""
        slide_stats = batch.groupBy(
            "symbol", time_slot("msg_timestamp", self.slide_seconds).alias("slide")
        ).agg(
            F.count("*").alias("n_quotes"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.var_pop("price").alias("variance"),
        )
        return (
            slide_stats.withColumn(
                "age", F.explode(F.lit(list(range(self.slides_per_window))))
            )
            .withColumn(
                "window_start",
                F.timestamp_seconds(F.expr("slide - age") * self.slide_seconds),
            )
            .drop("slide", "age")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates, pooling their variances around the combined mean.

        The sum-of-squares formula would lose small variances to floating-point rounding.
        """
        window_spec = Window.partitionBy("symbol", "window_start")
        combined_mean = F.expr("sum(n_quotes * mean_price)").over(window_spec) / F.sum(
            "n_quotes"
        ).over(window_spec)
        return (
            df.withColumn("shift", F.col("mean_price") - combined_mean)
            .groupBy("symbol", "window_start")
            .agg(
                F.expr("sum(n_quotes) AS n_quotes"),
                F.expr("sum(n_quotes * mean_price) / sum(n_quotes) AS mean_price"),
                F.expr("min(min_price) AS min_price"),
                F.expr("max(max_price) AS max_price"),
                F.expr(
                    "sum(n_quotes * (variance + shift * shift)) / sum(n_quotes) AS variance"
                ),
            )
        )

    def read(self) -> DataFrame:
        stddev = F.expr("IF(min_price = max_price, 0D, sqrt(variance))")
        return self.table.read().withColumn("stddev_price", stddev).drop("variance")


@dataclass
class SymbolSessions(UpsertJob):
    """Group each symbol's quotes into sessions separated by inactivity gaps of more than `gap_seconds`.

    Sessions are stored split at shard boundaries and merged on read, so a late quote that bridges two
    sessions updates only one shard. Quotes are pre-aggregated per time slot before sorting, which reduces
    even the most active symbol to a few dozen rows per day.
    """

    gap_seconds: int = 30 * MINUTE

    def open_table(self) -> UpsertTable:
        schema = "symbol STRING, session_start TIMESTAMP, last_seen TIMESTAMP, n_quotes BIGINT, peak_move DOUBLE"
        return self.table_by_time("spells", schema, "session_start", self.combine)

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid_symbols(
            parse_message_records(
                source, "symbol STRING, changesPercentage DOUBLE", ["msg_timestamp"]
            )
        )

    def summarise(self, batch: DataFrame) -> DataFrame:
        # Using the GCD ensures that a slot never contains a session gap or crosses a shard boundary.
        slot = time_slot(
            "msg_timestamp", math.gcd(self.gap_seconds, self.shard_hours * HOUR)
        )
        partial_sessions = batch.groupBy("symbol", slot.alias("slot")).agg(
            F.min("msg_timestamp").alias("session_start"),
            F.max("msg_timestamp").alias("last_seen"),
            F.count("*").alias("n_quotes"),
            F.max(
                F.when(is_finite("changesPercentage"), F.abs("changesPercentage"))
            ).alias("peak_move"),
        )
        return partial_sessions.drop("slot")

    def combine(self, df: DataFrame) -> DataFrame:
        return self._joined(
            df.withColumn("shard", self.table.sharding.shard), "symbol", "shard"
        ).drop("shard")

    def read(self) -> DataFrame:
        return self._joined(self.table.read(), "symbol")

    def _joined(self, sessions: DataFrame, *keys: str) -> DataFrame:
        def is_within_gap(window: WindowSpec) -> Column:
            previous_end = F.max("last_seen").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return F.col("session_start") <= add_seconds(previous_end, self.gap_seconds)

        aggregations = {
            "session_start": F.min,
            "last_seen": F.max,
            "n_quotes": F.sum,
            "peak_move": F.max,
        }
        order_by = ["session_start", "last_seen", "n_quotes", "peak_move"]
        return merge_adjacent(
            sessions, keys, order_by, is_within_gap, aggregations
        ).drop("run_no")


def price_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute OHLC bars for every symbol on the quote topic."""
    return PriceBars.over_stored_topics(spark, data_dir)


def sliding_price_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price statistics over 30-minute windows that slide every six minutes."""
    return SlidingPriceStats.over_stored_topics(spark, data_dir)


def symbol_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's sessions, separated by more than 30 minutes of inactivity."""
    return SymbolSessions.over_stored_topics(spark, data_dir)
