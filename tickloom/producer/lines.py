"""Publish manually entered text lines as raw messages for testing consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.folders import AtomicDirectory
from tickloom.operators.records import parse_records, decode_payload_text
from tickloom.schemas import MESSAGE_ID_COLUMNS, QUOTE_SCHEMA, QUOTES_TOPIC
from tickloom.sources.brokers import Broker


def publish_lines(
    spark: SparkSession, input_dir: str, broker: Broker, topic: str = QUOTES_TOPIC
) -> None:
    """Publish each line of the text files under `input_dir` as an unkeyed message, without JSON validation.

    Lines end at LF, CRLF or CR. Only a file's byte order mark is stripped, and a blank line becomes
    an empty message. Spark cannot read files whose names start with `_` or `.`, so if any exist,
    this raises ValueError before publishing anything.
    """
    if hidden_files := sorted(AtomicDirectory(spark, input_dir).hidden_content()):
        raise ValueError(
            f"Rename these in {input_dir}, or their lines would be skipped: {', '.join(hidden_files)}"
        )
    lines = spark.read.option("recursiveFileLookup", "true").text(input_dir)
    broker.publish(lines.toDF("msg_value"), topic)


def read_received_lines(broker: Broker, topic: str = QUOTES_TOPIC) -> DataFrame:
    """Return each message on `topic` as a `line`, with its size in bytes and its parsed quote count."""
    decoded = decode_payload_text(
        broker.scan(topic), keep=[*MESSAGE_ID_COLUMNS, "msg_value"]
    )
    return parse_records(decoded, "json_string", QUOTE_SCHEMA).selectExpr(
        "topic",
        "json_string AS line",
        "length(msg_value) AS n_bytes",
        "zeroifnull(array_size(records)) AS n_quotes",
        "msg_partition",
        "msg_offset",
    )
