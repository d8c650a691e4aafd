"""Streaming jobs that quarantine invalid messages and drop duplicates."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json_values import first_non_whitespace_char
from tickloom.functions.values import digest, decode_utf8
from tickloom.operators.picking import first_per_group
from tickloom.operators.records import (
    explode_records,
    flatten_records,
    parse_records,
    decode_payload_text,
)
from tickloom.schemas import MESSAGE_SCHEMA, QUOTE_SCHEMA, QUOTE_FIELDS
from tickloom.sinks.parquet import AppendTable
from tickloom.sinks.upsert import UpsertTable
from tickloom.streaming.consumer import ORIGIN, TRACED_QUOTE
from tickloom.streaming.jobs import StreamJob
from tickloom.workspace import cached


class MessageQuarantine(StreamJob):
    """Splits the quote topic into `quotes` and the `rejects` that a regular consumer would silently drop.

    A message is accepted if any of its quotes has a non-null field. Rejects keep their original bytes.
    """

    @cached_property
    def quotes(self) -> AppendTable:
        return self.append_table("quotes", TRACED_QUOTE)

    @cached_property
    def rejects(self) -> AppendTable:
        origin_schema = "msg_partition INT, msg_offset BIGINT, msg_timestamp TIMESTAMP"
        return self.append_table(
            "rejects",
            f"{origin_schema}, n_bytes INT, reason STRING, msg_key BINARY, msg_value BINARY",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        has_non_null_field = " OR ".join(
            f"q.{field} IS NOT NULL" for field in QUOTE_FIELDS
        )
        reject_reason = (
            F.when(F.expr(f"exists(records, q -> {has_non_null_field})"), None)
            .when(F.isnull("msg_value"), "no_value")
            .when(first_non_whitespace_char(decode_utf8("msg_value")) == "", "blank")
            .when(F.array_size("records") == 0, "empty_list")
            .when(F.isnotnull("records"), "foreign")
            .otherwise("unreadable")
        )
        classified = parse_records(
            source, decode_utf8("msg_value"), QUOTE_SCHEMA
        ).withColumn("reason", reject_reason)
        return classified.selectExpr(
            "msg_partition",
            "msg_offset",
            "msg_timestamp",
            "length(msg_value) AS n_bytes",
            "reason",
            "msg_key",
            "IF(reason IS NULL, NULL, msg_value) AS msg_value",
            "records",
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            accepted = explode_records(batch.filter("reason IS NULL"), keep=ORIGIN)
            self.quotes(flatten_records(accepted, keep=ORIGIN), batch_id)
            self.rejects(batch.filter("reason IS NOT NULL").drop("records"), batch_id)

    def read(self) -> DataFrame:
        return self.rejects.read()


class DeduplicatingJob(StreamJob):
    """Base class for jobs that deduplicate messages by topic, key, timestamp and payload, across partitions.

    The state table stores a digest instead of the full message. Duplicates share a timestamp, so a batch
    is checked only against the shards covering its own timestamps, however late a duplicate arrives.
    """

    @abstractmethod
    def write_originals(self, messages: DataFrame, batch_id: int) -> None:
        """Write the output for the batch's previously unseen messages. Must be idempotent."""

    @cached_property
    def seen(self) -> UpsertTable:
        return self.table_by_time(
            "seen",
            "msg_timestamp TIMESTAMP, digest BINARY",
            "msg_timestamp",
            lambda df: df,
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.withColumn("digest", digest("topic", "msg_key", "msg_value"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ["msg_timestamp", "digest"]
        with cached(batch):
            deduplicated = first_per_group(
                batch, dedup_keys, ["msg_partition", "msg_offset"]
            )
            with cached(
                deduplicated.join(
                    self.seen.matching(batch, *dedup_keys), dedup_keys, "left_anti"
                )
            ) as new_messages:
                # Write the output before updating state, or a crash in between would drop the batch as already seen.
                self.write_originals(new_messages.drop("digest"), batch_id)
                self.seen.upsert(new_messages.select(*dedup_keys), batch_id)


class MessageDeduplicator(DeduplicatingJob):
    """Appends the deduplicated messages from all topics to a table."""

    topics = ()

    @cached_property
    def passed(self) -> AppendTable:
        return self.append_table("messages", MESSAGE_SCHEMA)

    def write_originals(self, messages: DataFrame, batch_id: int) -> None:
        self.passed(messages, batch_id)

    def read(self) -> DataFrame:
        return self.passed.read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages on the quote topic that contain no usable quote, with the rejection reason."""
    return MessageQuarantine.over_stored_topics(spark, data_dir).drop(
        "msg_key", "msg_value"
    )


def deduplicate_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages from all topics, dropping duplicates caused by at-least-once delivery."""
    keep_columns = ["topic", decode_utf8("msg_key").alias("key_text"), "msg_timestamp"]
    return decode_payload_text(
        MessageDeduplicator.over_stored_topics(spark, data_dir), keep_columns
    )
