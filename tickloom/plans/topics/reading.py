"""Batch reads of the topics: full scans, range scans, and records at each stage of parsing."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import decode_utf8
from tickloom.operators.codec import decode_messages
from tickloom.operators.records import (
    explode_records,
    flatten_records,
    parse_json_lenient,
    parse_message_records,
    parse_records,
    decode_payload_text,
)
from tickloom.schemas import (
    MESSAGE_ID_COLUMNS,
    OTC_TOPIC,
    PARTNER_TOPIC,
    QUOTE_SCHEMA,
    QUOTES_TOPIC,
)
from tickloom.sources.brokers import open_stored_broker
from tickloom.sources.offsets import get_committed_offsets
from tickloom.sources.tables import read_table
from tickloom.streaming.providers import PARTNER_PAYLOAD_SCHEMA
from tickloom.workspace import spread

# Quote schema with the fields that the provider added later. They are null in older messages.
EXTENDED_QUOTE_SCHEMA = (
    "symbol STRING, price DOUBLE, volume BIGINT, halted BOOLEAN, "
    "tags ARRAY<STRING>, venue STRUCT<code STRING, lot INT>"
)
REPLAY_START = datetime(2025, 4, 1, tzinfo=UTC)
REPLAY_END = datetime(2025, 4, 2, tzinfo=UTC)
_RECORD_KEYS = (*MESSAGE_ID_COLUMNS, "list_pos")


def describe_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return each message as text, with its JSON type and its number of elements or fields."""
    n_children = F.expr("""CASE json_kind
        WHEN 'array' THEN size(CAST(payload AS ARRAY<VARIANT>))
        WHEN 'object' THEN size(CAST(payload AS MAP<STRING, VARIANT>)) END""")
    return decode_messages(messages, strict).select(
        *MESSAGE_ID_COLUMNS,
        "msg_timestamp",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("json_string"),
        "json_kind",
        n_children.alias("n_children"),
    )


def inspect_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message currently in the topics, without applying a schema."""
    return describe_messages(spread(open_stored_broker(spark, data_dir).scan()))


def scan_topic_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    end: datetime = REPLAY_END,
) -> DataFrame:
    """Read each quote topic partition from its first message at or after `start` up to its first at or after `end`."""
    messages = open_stored_broker(spark, data_dir).scan(
        QUOTES_TOPIC, start=start, end=end
    )
    return decode_payload_text(
        messages, keep=["msg_partition", "msg_offset", "msg_timestamp"]
    )


def unread_messages(
    spark: SparkSession, data_dir: str, group: str = "dashboard"
) -> DataFrame:
    """Read a consumer group's backlog as a batch, from its committed offsets to the latest offsets."""
    committed_offsets = get_committed_offsets(
        read_table(spark, data_dir, "offset_commits"), group
    )
    return decode_payload_text(
        open_stored_broker(spark, data_dir).scan(start=committed_offsets),
        keep=[*MESSAGE_ID_COLUMNS, "msg_timestamp"],
    )


def extended_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse the main provider's topics with the extended schema, so that newer fields become columns."""
    messages = spread(open_stored_broker(spark, data_dir).scan(QUOTES_TOPIC, OTC_TOPIC))
    return parse_message_records(messages, EXTENDED_QUOTE_SCHEMA, _RECORD_KEYS)


def payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the payload of each message, decoded as text."""
    return decode_payload_text(open_stored_broker(spark, data_dir).scan())


def canonical_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload as compact JSON with sorted keys, along with its inferred type."""
    decoded = decode_messages(
        spread(open_stored_broker(spark, data_dir).scan()), strict=False
    )
    return decoded.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "json_kind",
        "schema_of_variant(payload) AS payload_type",
        "to_json(payload) AS canonical_json",
    )


def quote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the main provider's snapshots to one struct row per element. Null elements are preserved."""
    messages = spread(open_stored_broker(spark, data_dir).scan(QUOTES_TOPIC, OTC_TOPIC))
    return explode_records(
        parse_records(messages, decode_utf8("msg_value"), QUOTE_SCHEMA),
        keep=_RECORD_KEYS,
    )


def partner_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the partner's nested records into columns, leaving numeric values as their raw strings."""
    messages = spread(open_stored_broker(spark, data_dir).scan(PARTNER_TOPIC))
    records = parse_json_lenient(decode_utf8("msg_value"), PARTNER_PAYLOAD_SCHEMA)[
        "data"
    ]
    return flatten_records(
        explode_records(messages, records, _RECORD_KEYS), keep=_RECORD_KEYS
    )
