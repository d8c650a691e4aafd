"""A table of daily bars, maintained incrementally from weekly loads of the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, utc_date, utc_midnight
from tickloom.operators.bars import (
    BAR_SCHEMA,
    BAR_ORDER_COLUMNS,
    merge_bars,
    quotes_to_bars,
)
from tickloom.plans.history import with_quote_date, get_distinct_ticks
from tickloom.schemas import ARCHIVE_ORDER
from tickloom.sinks.upsert import Sharding, UpsertTable
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize, new_scratch_path, short_lived_tables

_DAYS_PER_LOAD = 7
_BAR_KEYS = ("symbol", "quote_date")
_ORDER_KEY_TYPE = "STRUCT<snapshot_ts TIMESTAMP, feed_id BIGINT, list_pos INT>"
_SCHEMA = f"symbol STRING, quote_date DATE, {BAR_SCHEMA}, n_loads INT, opened_by {_ORDER_KEY_TYPE}, closed_by {_ORDER_KEY_TYPE}"


class DailyBarsTable:
    """OHLC bars per symbol and day. A late-arriving row updates the bar for its quote date, including the open."""

    def __init__(self, spark: SparkSession, path: str, shard_days: int = 7):
        sharding = Sharding.by_time(utc_midnight("quote_date"), shard_days * 24)
        self.table = UpsertTable(spark, path, _SCHEMA, sharding, _merge_loads)

    def catch_up(self, history: DataFrame, before: date | None = None) -> None:
        """Upsert the rows stored in each UTC week as one load, starting from the first unprocessed week.

        Each week is loaded only once. While the archive is still being written, pass today's date as
        `before` to exclude the incomplete week.
        """
        pending = history.withColumn(
            "load_no", F.unix_date(F.trunc(utc_date("stored_at"), "week"))
        )
        if before is not None:
            pending = pending.filter(
                F.col("load_no") + _DAYS_PER_LOAD <= F.unix_date(F.lit(before))
            )
        if (last_week_start := self.table.latest_version()) is not None:
            high_watermark = F.timestamp_seconds(
                F.lit((last_week_start + _DAYS_PER_LOAD) * DAY)
            )
            pending = pending.filter(F.col("stored_at") >= high_watermark)
        # Aggregate all pending weeks in a single pass over the archive.
        with short_lived_tables(history.sparkSession):
            bars = materialize(
                _bars_per_load(pending), "weekly-bars", partition_by=["load_no"]
            )
            for load_no in sorted(bars.agg(F.collect_set("load_no")).first()[0]):
                updates = bars.filter(F.col("load_no") == load_no).drop("load_no")
                self.table.upsert(updates.withColumn("n_loads", F.lit(1)), load_no)

    def read(self) -> DataFrame:
        return self.table.read().drop(*BAR_ORDER_COLUMNS)


def _merge_loads(bars: DataFrame) -> DataFrame:
    return merge_bars(bars, _BAR_KEYS, F.expr("int(sum(n_loads)) AS n_loads"))


def _bars_per_load(history: DataFrame) -> DataFrame:
    keys = [*_BAR_KEYS, "load_no"]
    return merge_bars(
        quotes_to_bars(
            with_quote_date(get_distinct_ticks(history, "load_no")), keys, ARCHIVE_ORDER
        ),
        keys,
    )


def daily_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from the archive incrementally, one ingestion week at a time."""
    bars = DailyBarsTable(spark, new_scratch_path(spark, "daily-bars"))
    bars.catch_up(read_history(spark, data_dir))
    return bars.read()
