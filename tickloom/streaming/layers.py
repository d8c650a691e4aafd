"""Raw, clean and daily tables in a medallion architecture, where each layer streams from the previous one.

The raw table stores every message unchanged, so the other two can be rebuilt from it alone, for
example when a cleaning rule changes after the broker's retention period has expired.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.folders import AtomicDirectory
from tickloom.functions.times import utc_date
from tickloom.functions.values import is_valid_price
from tickloom.schemas import MESSAGE_SCHEMA, QUOTE_SCHEMA
from tickloom.sinks.delivery import Trigger
from tickloom.sinks.parquet import AppendTable
from tickloom.sinks.upsert import UpsertTable
from tickloom.sources.brokers import open_stored_broker
from tickloom.streaming.cleaning import DeduplicatingJob
from tickloom.streaming.jobs import AppendJob, UpsertJob
from tickloom.streaming.providers import PARSERS_BY_TOPIC, parse_provider_quotes
from tickloom.workspace import cached, new_scratch_path

_CLEAN_QUOTE_SCHEMA = f"topic STRING, msg_partition INT, msg_offset BIGINT, list_pos INT, quote_ts TIMESTAMP, {QUOTE_SCHEMA}"
_DAILY_AGGREGATIONS = (
    "sum(n_quotes) AS n_quotes",
    "min(low_price) AS low_price",
    "max(high_price) AS high_price",
    "max(last_ts) AS last_ts",
    "max(struct(last_ts, last_price)).last_price AS last_price",
)


class RawMessages(AppendJob):
    """Ingest every message from the provider topics with its metadata and original payload bytes."""

    topics = tuple(PARSERS_BY_TOPIC)
    schema = MESSAGE_SCHEMA

    def prepare(self, source: DataFrame) -> DataFrame:
        return source


class CleanQuotes(DeduplicatingJob):
    """Extract valid quotes from deduplicated messages, trimming and upper-casing their symbols.

    Invalid quotes and messages without quotes go to `quarantine` with their source metadata and a `reason`.
    """

    @cached_property
    def quotes(self) -> AppendTable:
        return self.append_table("quotes", _CLEAN_QUOTE_SCHEMA)

    @cached_property
    def quarantine(self) -> AppendTable:
        return self.append_table("quarantine", f"{_CLEAN_QUOTE_SCHEMA}, reason STRING")

    def write_originals(self, messages: DataFrame, batch_id: int) -> None:
        normalized_symbol = F.translate(
            F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
        )
        rejection_reason = (
            F.when(F.isnull("list_pos"), "no_quotes")
            .when(F.isnull("symbol") | (F.col("symbol") == ""), "no_symbol")
            .when(~is_valid_price("price"), "bad_price")
        )
        quotes = parse_provider_quotes(messages, keep_empty=True).withColumn(
            "symbol", normalized_symbol
        )
        with cached(quotes.withColumn("reason", rejection_reason)) as validated:
            self.quarantine(validated.filter("reason IS NOT NULL"), batch_id)
            self.quotes(validated.filter("reason IS NULL"), batch_id)

    def read(self) -> DataFrame:
        return self.quotes.read()


class DailyPrices(UpsertJob):
    """Aggregate clean quotes into a count, price range and last price per symbol and UTC day.

    A late quote updates the day of its event time.
    """

    def open_table(self) -> UpsertTable:
        schema = (
            "symbol STRING, quote_date DATE, topic STRING, "
            "n_quotes BIGINT, low_price DOUBLE, high_price DOUBLE, last_ts TIMESTAMP, last_price DOUBLE"
        )
        return self.table_by_time("days", schema, "last_ts", self.combine)

    def prepare(self, source: DataFrame) -> DataFrame:
        price_exprs = (f"price AS {name}_price" for name in ("low", "high", "last"))
        with_date = source.withColumn("quote_date", utc_date("quote_ts"))
        return with_date.selectExpr(
            "symbol",
            "quote_date",
            "topic",
            "1L AS n_quotes",
            "quote_ts AS last_ts",
            *price_exprs,
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "quote_date", "topic").agg(
            *map(F.expr, _DAILY_AGGREGATIONS)
        )

    def read(self) -> DataFrame:
        n_quotes, *price_aggs = map(F.expr, _DAILY_AGGREGATIONS)
        n_topics = F.expr("int(count(*)) AS n_topics")
        return (
            self.table.read()
            .groupBy("symbol", "quote_date")
            .agg(n_quotes, n_topics, *price_aggs)
        )


@dataclass
class LayeredTables:
    """Manage the raw, clean and daily tables under `path`.

    Each layer has its own checkpoint, so it may be ahead of the next one when the pipeline stops.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        self.raw = RawMessages(self.spark, f"{self.path}/raw")
        self._finished_builds = AtomicDirectory(self.spark, f"{self.path}/builds")
        self._open(max(map(int, self._finished_builds.names()), default=0))

    def run(self, messages: DataFrame) -> DataFrame:
        """Process the currently available `messages` through all three layers and return the daily table."""
        self.raw.run(messages)
        return self._catch_up()

    def start(self, messages: DataFrame, trigger: Trigger) -> list[StreamingQuery]:
        """Start one streaming query per layer. The queries run concurrently until stopped."""
        layers = (
            (self.raw, messages),
            (self.clean, self.raw.table.stream()),
            (self.daily, self.clean.quotes.stream()),
        )
        return [job.start(source, trigger) for job, source in layers]

    def rebuild(self) -> DataFrame:
        """Rebuild the clean and daily tables from the raw table in new directories, and switch over on completion."""
        self._open(self._build + 1)
        daily = self._catch_up()
        self._finished_builds.add_text(str(self._build), "")
        return daily

    def _open(self, build_id: int) -> None:
        self._build = build_id
        self.clean = CleanQuotes(self.spark, f"{self.path}/clean-{build_id}")
        self.daily = DailyPrices(self.spark, f"{self.path}/daily-{build_id}")

    def _catch_up(self) -> DataFrame:
        self.clean.run(self.raw.table.stream())
        return self.daily.run(self.clean.quotes.stream())


def layered_tables_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices from all provider topics in two runs, the first of which loads only the raw table."""
    path = new_scratch_path(spark, "layers")
    messages = open_stored_broker(spark, data_dir).subscribe(*RawMessages.topics)
    LayeredTables(spark, path).raw.run(messages)
    return LayeredTables(spark, path).run(messages)
