"""Streaming joins of live quotes with listings, a second provider's prices, and user alert rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MINUTE, seconds_between, time_slot
from tickloom.functions.values import is_finite, null_unless
from tickloom.operators.crossings import find_first_crossings
from tickloom.operators.ordered import as_of_join
from tickloom.operators.picking import first_per_group, last_per
from tickloom.operators.records import parse_message_records
from tickloom.operators.usable import filter_valid_prices
from tickloom.schemas import (
    ARCHIVE_ORDER,
    LIVE_ORDER,
    PARTNER_TOPIC,
    PRICE_SCHEMA,
    QUOTES_TOPIC,
    TABLE_SCHEMAS,
)
from tickloom.sinks.delivery import claim_for_stream
from tickloom.sinks.upsert import Transform, UpsertTable
from tickloom.sources.tables import read_table, read_parquet_stream, table_path
from tickloom.streaming.consumer import ORIGIN
from tickloom.streaming.jobs import AppendJob, StreamJob, UpsertJob
from tickloom.streaming.providers import parse_provider_quotes
from tickloom.workspace import cached, new_scratch_path

_ORIGIN_SCHEMA = (
    "msg_partition INT, msg_offset BIGINT, list_pos INT, msg_timestamp TIMESTAMP"
)


@dataclass
class EnrichedQuotes(AppendJob):
    """Enrich each quote with its symbol's venue and sector from `listings`, as of the quote's timestamp.

    If versions share a `valid_from`, the one with the highest `listing_id` is a correction and takes precedence.
    """

    listings: DataFrame

    schema = f"{_ORIGIN_SCHEMA}, {PRICE_SCHEMA}, listing_id BIGINT, venue STRING, sector STRING"

    def prepare(self, source: DataFrame) -> DataFrame:
        return parse_message_records(source, PRICE_SCHEMA, ORIGIN)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        listing_versions = self.listings.select(
            "symbol", "valid_from", "listing_id", "venue", "sector"
        )
        with cached(batch):
            enriched = as_of_join(
                batch, listing_versions, ["symbol"], "msg_timestamp", "valid_from"
            )
            self.table(enriched.drop("valid_from"), batch_id)


@dataclass
class PartnerPriceCheck(StreamJob):
    """Join each partner quote to the main provider's latest price within the preceding `max_age_seconds`.

    Either stream may be late, so a pair is updated when a closer main quote arrives. Spark's stream-stream
    join would have to emit every candidate and drop late data. This job instead stores the main prices in
    a table and rejoins only the partner quotes timestamped shortly after a new main quote for their symbol.
    """

    max_age_seconds: int = 6 * MINUTE

    topics = (QUOTES_TOPIC, PARTNER_TOPIC)

    def __post_init__(self) -> None:
        if self.max_age_seconds > self.shard_hours * HOUR:
            raise ValueError("A shard must be at least as long as max_age_seconds.")

    @cached_property
    def main_prices(self) -> UpsertTable:
        deduplicate = partial(
            last_per, keys=["symbol", "msg_timestamp"], order=LIVE_ORDER
        )
        return self.table_by_time(
            "main_prices",
            f"{_ORIGIN_SCHEMA}, {PRICE_SCHEMA}",
            "msg_timestamp",
            deduplicate,
        )

    @cached_property
    def pairs(self) -> UpsertTable:
        schema = f"{_ORIGIN_SCHEMA}, {PRICE_SCHEMA}, main_ts TIMESTAMP, main_price DOUBLE, revision BIGINT"
        return self.table_by_time(
            "pairs",
            schema,
            "msg_timestamp",
            partial(last_per, keys=ORIGIN, order=["revision"]),
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid_prices(parse_provider_quotes(source)).select(
            "topic", *ORIGIN, "symbol", "price"
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        claim_for_stream(self.pairs.folder)
        with cached(batch):
            main, partner = (
                batch.filter(batch["topic"] == topic).drop("topic")
                for topic in self.topics
            )
            self.main_prices.upsert(main, batch_id)
            shards = {
                shard + offset
                for shard in self.pairs.sharding.shards_of(batch)
                for offset in (-1, 0, 1)
            }
            stale_pairs = self.pairs.read(shards, self._close_to(main, side=1))
            with cached(
                partner.unionByName(stale_pairs.select(*partner.columns))
            ) as to_match:
                candidates = self.main_prices.read(
                    shards, self._close_to(to_match, side=-1)
                )
                updates = self._paired(to_match, candidates).withColumn(
                    "revision", F.lit(batch_id).cast("bigint")
                )
                self.pairs.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        pairs = (
            self.pairs.read()
            .drop("revision")
            .withColumnRenamed("price", "partner_price")
        )
        return pairs.selectExpr("*", "partner_price / main_price AS price_ratio")

    def _close_to(self, quotes: DataFrame, side: int) -> Transform:
        """Build a semi-join filter for rows that are close in time to one of `quotes` with the same symbol.

        Time is bucketed into slots of `max_age_seconds`. A row matches if it is in the quote's slot or in
        the adjacent slot given by `side` (-1 for the previous, 1 for the next).
        """
        slot = time_slot("msg_timestamp", max(self.max_age_seconds, 1))
        join_keys = quotes.select(
            "symbol", F.explode(F.array(slot, slot + side)).alias("slot")
        ).distinct()
        return (
            lambda df: df.withColumn("slot", slot)
            .join(join_keys, ["symbol", "slot"], "left_semi")
            .drop("slot")
        )

    def _paired(self, partner: DataFrame, main: DataFrame) -> DataFrame:
        main_prices = main.selectExpr(
            "symbol", "msg_timestamp AS main_ts", "price AS main_price"
        )
        is_recent = seconds_between("main_ts", "msg_timestamp") <= self.max_age_seconds
        joined = as_of_join(
            partner, main_prices, ["symbol"], "msg_timestamp", "main_ts"
        )
        return joined.withColumns(
            {name: null_unless(is_recent, name) for name in ("main_ts", "main_price")}
        )


@dataclass
class PriceAlerts(UpsertJob):
    """Emit one alert per rule, for the earliest quote that reaches the threshold while the rule is active.

    The source is a stream of archived quotes. A late match with an earlier event time replaces the alert.
    """

    rules: DataFrame

    def open_table(self) -> UpsertTable:
        schema = (
            "rule_id BIGINT, symbol STRING, direction STRING, threshold DOUBLE, "
            "snapshot_ts TIMESTAMP, feed_id BIGINT, list_pos INT, price DOUBLE"
        )
        return self.table_by_key("alerts", schema, "rule_id", self.combine)

    def prepare(self, source: DataFrame) -> DataFrame:
        return filter_valid_prices(source).select("symbol", *ARCHIVE_ORDER, "price")

    def summarise(self, batch: DataFrame) -> DataFrame:
        return find_first_crossings(
            batch, self.rules.filter(is_finite("threshold"))
        ).drop("active_from", "active_to")

    def combine(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, ["rule_id"], ARCHIVE_ORDER)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumnRenamed("snapshot_ts", "fired_at")
            .drop("list_pos")
        )


def enrich_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live quote with the listing that was valid for its symbol at the quote's timestamp."""
    return EnrichedQuotes.over_stored_topics(
        spark, data_dir, listings=read_table(spark, data_dir, "symbol_listings")
    )


def partner_price_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each partner quote to the main provider's latest price within the preceding six minutes."""
    return PartnerPriceCheck.over_stored_topics(spark, data_dir)


def price_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote archive as a stream and return the alert triggered by each rule."""
    job = PriceAlerts(
        spark,
        new_scratch_path(spark, "alerts"),
        read_table(spark, data_dir, "alert_rules"),
    )
    return job.run(
        read_parquet_stream(
            spark, table_path(data_dir, "quote_history"), TABLE_SCHEMAS["quote_history"]
        )
    )
