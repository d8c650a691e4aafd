"""Replay stored rows to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import decode_utf8
from tickloom.operators.codec import encode_arrays, encode_objects
from tickloom.operators.records import (
    parse_message_records,
    parse_records,
    decode_payload_text,
)
from tickloom.schemas import QUOTES_TOPIC, QUOTE_FIELDS, SNAPSHOT_KEYS, TABLE_SCHEMAS
from tickloom.sources.brokers import Broker, FolderBroker
from tickloom.sources.tables import read_table
from tickloom.workspace import new_scratch_path

LISTINGS_TOPIC = "listings"


def replay_archive(
    history: DataFrame, broker: Broker, topic: str = QUOTES_TOPIC
) -> None:
    """Publish one message per archived snapshot, oldest first, keyed by feed id and with its original timestamp."""
    quotes = history.withColumnRenamed("changes_percentage", "changesPercentage")
    snapshots = encode_arrays(
        quotes, QUOTE_FIELDS, by=SNAPSHOT_KEYS, position="list_pos"
    )
    messages = snapshots.selectExpr(
        "string(feed_id) AS msg_key", "msg_value", "snapshot_ts AS msg_timestamp"
    )
    broker.publish(messages, topic, order=["msg_timestamp", "msg_key"])


def publish_rows(df: DataFrame, key_column: str, broker: Broker, topic: str) -> None:
    """Publish each row as a JSON object, keyed by `key_column` cast to a string."""
    broker.publish(
        encode_objects(
            df, df.columns, keep=[F.col(key_column).cast("string").alias("msg_key")]
        ),
        topic,
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic and read it back as one JSON array per snapshot, with its symbols."""
    broker = FolderBroker(spark, new_scratch_path(spark, "replay"))
    replay_archive(read_table(spark, data_dir, "quote_history"), broker)
    decoded = decode_payload_text(
        broker.scan(QUOTES_TOPIC), keep=["msg_key", "msg_timestamp"]
    )
    return parse_records(decoded, "json_string", "symbol STRING").selectExpr(
        "bigint(string(msg_key)) AS feed_id",
        "msg_timestamp AS snapshot_ts",
        "array_size(records) AS n_quotes",
        "records.symbol AS symbols",
        "json_string AS payload",
    )


def published_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listing version as a JSON object keyed by symbol, then read back and parse the messages."""
    broker = FolderBroker(spark, new_scratch_path(spark, "listings"))
    publish_rows(
        read_table(spark, data_dir, "symbol_listings"), "symbol", broker, LISTINGS_TOPIC
    )
    messages = broker.scan(LISTINGS_TOPIC).withColumn(
        "key_text", decode_utf8("msg_key")
    )
    return parse_message_records(
        messages, TABLE_SCHEMAS["symbol_listings"], keep=["key_text"]
    )
