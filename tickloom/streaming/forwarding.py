"""Topic-to-topic streams for rekeying and mirroring messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.values import decode_utf8
from tickloom.operators.codec import encode_objects
from tickloom.operators.records import (
    parse_message_quotes,
    parse_message_records,
    decode_payload_text,
)
from tickloom.operators.usable import filter_valid_symbols
from tickloom.schemas import QUOTE_SCHEMA, QUOTES_TOPIC, QUOTE_FIELDS
from tickloom.sinks.delivery import AVAILABLE_NOW, Trigger
from tickloom.sources.brokers import Broker, FolderBroker, open_stored_broker
from tickloom.streaming.consumer import ORIGIN
from tickloom.workspace import new_scratch_path

BY_SYMBOL_TOPIC = "quotes_by_symbol"
SINGLE_QUOTE_SCHEMA = (
    f"{QUOTE_SCHEMA}, source_partition INT, source_offset BIGINT, list_pos INT"
)
_SOURCE_COLUMNS = ("source_partition", "source_offset", "list_pos")


def rekey_by_symbol(
    messages: DataFrame,
    target: Broker,
    checkpoint: str,
    topic: str = BY_SYMBOL_TOPIC,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish each quote as a `SINGLE_QUOTE_SCHEMA` message keyed by symbol, preserving source partition order."""
    quotes = filter_valid_symbols(parse_message_quotes(messages, ORIGIN))
    with_lineage = quotes.withColumnsRenamed(
        {"msg_partition": "source_partition", "msg_offset": "source_offset"}
    )
    keep_columns = [F.col("symbol").alias("msg_key"), "msg_timestamp", *_SOURCE_COLUMNS]
    keyed_messages = encode_objects(
        with_lineage, [*QUOTE_FIELDS, *_SOURCE_COLUMNS], keep_columns
    )
    return target.publish_stream(
        keyed_messages, checkpoint, topic, trigger, order=_SOURCE_COLUMNS
    )


def rekey_by_symbol_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the quote topic to one message per quote, then read back and decode the result."""
    scratch_dir = new_scratch_path(spark, "rekeyed")
    target = FolderBroker(spark, f"{scratch_dir}/topics")
    snapshots = open_stored_broker(spark, data_dir).subscribe(QUOTES_TOPIC)
    rekey_by_symbol(snapshots, target, f"{scratch_dir}/checkpoint").awaitTermination()
    keep_columns = ["msg_key", "msg_timestamp", "msg_partition"]
    rekeyed_quotes = parse_message_records(
        target.scan(BY_SYMBOL_TOPIC), SINGLE_QUOTE_SCHEMA, keep_columns
    )
    return rekeyed_quotes.select(
        *_SOURCE_COLUMNS,
        "msg_timestamp",
        decode_utf8("msg_key").alias("key_text"),
        *QUOTE_FIELDS,
        F.col("msg_partition").alias("target_partition"),
    )


def mirrored_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror all topics to a second broker, including duplicates and malformed payloads, and read them back."""
    scratch_dir = new_scratch_path(spark, "mirror")
    mirror = FolderBroker(spark, f"{scratch_dir}/topics")
    mirror.publish_stream(
        open_stored_broker(spark, data_dir).subscribe(), f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return decode_payload_text(
        mirror.scan(),
        keep=["topic", decode_utf8("msg_key").alias("key_text"), "msg_timestamp"],
    )
