"""Tail topics, writing each message in full on a single line, in offset order per partition.

Each line contains the message envelope as a JSON object, a tab, and the payload. A payload that is a single
JSON value is written as JSON. Any other payload is quoted as a JSON string, and a null payload is omitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.folders import AtomicDirectory
from tickloom.functions.values import decode_utf8
from tickloom.operators.codec import DECODE_ERROR_KINDS, decode_messages, encode_objects
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    burst_key,
    with_running_aggregates,
)
from tickloom.operators.records import parse_json_lenient
from tickloom.schemas import MESSAGE_ID_COLUMNS, PARTITION_KEYS
from tickloom.sinks.delivery import (
    Sink,
    Trigger,
    claim_for_stream,
    write_to_sinks,
    processing_time_trigger,
)
from tickloom.sources.brokers import Broker, StartPosition
from tickloom.workspace import materialize

_ENVELOPE_SCHEMA = (
    "topic STRING, msg_partition INT, msg_offset BIGINT, msg_timestamp TIMESTAMP, msg_timestamp_type INT, "
    "key_text STRING, json_kind STRING"
)
_DETAIL_COLUMNS = ("msg_timestamp", "msg_timestamp_type", "key_text", "json_kind")


def print_lines(lines: DataFrame, batch_id: int) -> None:
    """Print lines to the console, holding one Spark partition in driver memory at a time."""
    for row in lines.toLocalIterator():
        print(row.line)


@dataclass(frozen=True)
class LineFileSink:
    """Text file sink that writes one subdirectory per batch, so that file paths sort in output order."""

    spark: SparkSession
    path: str

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        directory = AtomicDirectory(self.spark, self.path)
        claim_for_stream(directory)
        directory.add_table(f"batch-{batch_id:012d}", lines, file_format="text")

    def read(self) -> DataFrame:
        """Parse the written lines back into messages, with a per-partition `line_no` and the `value_text`."""
        AtomicDirectory(self.spark, self.path).create()
        lines = self.spark.read.option("recursiveFileLookup", "true").text(self.path)
        envelope, payload = (
            F.split_part("value", F.lit("\t"), F.lit(part_num)) for part_num in (1, 2)
        )
        unquoted = F.get(
            parse_json_lenient(F.format_string("[%s]", payload), "ARRAY<STRING>"), 0
        )
        json_kind = F.col("json_kind")
        messages = lines.select(
            "value",
            F.inline(F.array(parse_json_lenient(envelope, _ENVELOPE_SCHEMA))),
            F.expr("struct(_metadata.file_path, _metadata.file_block_start) AS block"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn(
            "value",
            F.when(json_kind.isin(*DECODE_ERROR_KINDS), unquoted).when(
                json_kind != "no_value", payload
            ),
        )
        output_order = Ordering(
            PARTITION_KEYS, ["block", "row"], burst_key("block", "row")
        )
        numbered = with_running_aggregates(
            materialize(messages, "printed"),
            output_order,
            line_no=RunningAggregate.count(),
        )
        return numbered.selectExpr(
            *MESSAGE_ID_COLUMNS, "line_no", *_DETAIL_COLUMNS, "value AS value_text"
        )


def follow_messages(
    broker: Broker,
    checkpoint: str,
    *topics: str,
    sink: Sink = print_lines,
    start: StartPosition = "latest",
    strict: bool = False,
    trigger: Trigger = processing_time_trigger(),
) -> StreamingQuery:
    """Write one line to `sink` per message on `topics`. The query runs until stopped, even when idle."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink(format_message_lines(batch, strict), batch_id)

    return write_to_sinks(
        broker.subscribe(*topics, start=start, checkpoint=checkpoint),
        [write_batch],
        checkpoint,
        trigger,
    )


def format_message_lines(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Format each message as an untruncated `line`, sorted by topic, partition and offset."""
    text = decode_utf8("msg_value")
    # In valid JSON, unescaped line breaks and tabs only occur between tokens, so they are safe to replace.
    single_line = F.regexp_replace(text, r"[\t\r\n]+", " ")
    quoted = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    payload = (
        F.when(F.col("json_kind").isin(*DECODE_ERROR_KINDS), quoted)
        .otherwise(single_line)
        .alias("value")
    )
    decoded = decode_messages(messages.orderBy(*MESSAGE_ID_COLUMNS), strict).withColumn(
        "key_text", decode_utf8("msg_key")
    )
    encoded = encode_objects(
        decoded, [*MESSAGE_ID_COLUMNS, *_DETAIL_COLUMNS], keep=[payload]
    )
    return encoded.select(
        F.concat_ws("\t", decode_utf8("msg_value"), "value").alias("line")
    )
