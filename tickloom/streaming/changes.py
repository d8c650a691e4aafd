"""Derive a stream of price changes from repeated full snapshots."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import decode_utf8
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_lag,
    with_running_aggregates,
)
from tickloom.operators.picking import last_per
from tickloom.operators.records import parse_message_records
from tickloom.operators.usable import filter_valid_prices
from tickloom.schemas import PRICE_SCHEMA
from tickloom.sinks.parquet import AppendTable
from tickloom.sinks.upsert import UpsertTable
from tickloom.streaming.jobs import StreamJob
from tickloom.workspace import cached

_SERIES_KEYS = ("msg_partition", "feed_name", "symbol")
_TICK_SCHEMA = (
    "msg_partition INT, msg_offset BIGINT, list_pos INT, feed_name STRING, symbol STRING, "
    "msg_timestamp TIMESTAMP, price DOUBLE"
)


class PriceChanges(StreamJob):
    """Appends a row whenever a price differs from the previous one for the same partition, feed and symbol.

    A quote is dropped as stale if it arrives after one with a later timestamp. Messages must arrive
    in offset order within each partition, as they do from Kafka.
    """

    @cached_property
    def changes(self) -> AppendTable:
        return self.append_table("changes", f"{_TICK_SCHEMA}, previous_price DOUBLE")

    @cached_property
    def last_prices(self) -> UpsertTable:
        return self.table_by_key(
            "last_prices", _TICK_SCHEMA, "feed_name", _get_latest_ticks
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        keyed_messages = source.filter("msg_key IS NOT NULL").withColumn(
            "feed_name", decode_utf8("msg_key")
        )
        keep_columns = [
            "msg_partition",
            "msg_offset",
            "list_pos",
            "feed_name",
            "msg_timestamp",
        ]
        return filter_valid_prices(
            parse_message_records(keyed_messages, PRICE_SCHEMA, keep_columns)
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            previous_ticks = self.last_prices.matching(batch, *_SERIES_KEYS)
            # Write the output before updating state, so a replayed batch is never compared with itself.
            self.changes(_detect_price_changes(previous_ticks, batch), batch_id)
            self.last_prices.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.changes.read()


def _detect_price_changes(previous_ticks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the ticks whose price changed. `previous_ticks` precede them in each series and are not re-emitted."""
    series = ticks.withColumn("is_new", F.lit(True)).unionByName(
        previous_ticks.withColumn("is_new", F.lit(False))
    )
    arrival_order = Ordering.by_number(_SERIES_KEYS, "msg_offset", "list_pos")
    in_order_ticks = with_running_aggregates(
        series, arrival_order, newest=RunningAggregate.max("msg_timestamp")
    ).filter("msg_timestamp = newest")
    with_previous_price = with_lag(
        in_order_ticks, arrival_order, previous_price="price"
    )
    return with_previous_price.filter(
        "is_new AND price IS DISTINCT FROM previous_price"
    ).drop("is_new", "newest")


def _get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the last non-stale tick per series: the one with the latest timestamp, with ties broken by arrival."""
    return last_per(ticks, _SERIES_KEYS, ["msg_timestamp", "msg_offset", "list_pos"])


def price_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change per feed and symbol on the quote topic, along with the previous price."""
    return PriceChanges.over_stored_topics(spark, data_dir)
