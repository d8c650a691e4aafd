"""Message brokers backed by Kafka or a Parquet directory. Both return the columns of `MESSAGE_SCHEMA`."""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tickloom.folders import AtomicDirectory
from tickloom.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from tickloom.sinks.delivery import (
    AVAILABLE_NOW,
    Trigger,
    get_current_query_id,
    write_to_sinks,
)
from tickloom.sources.offsets import (
    filter_offset_range,
    get_end_offsets,
    get_offsets_for_time,
)
from tickloom.sources.tables import read_parquet_stream, table_path
from tickloom.workspace import spread

StartPosition = Literal["earliest", "latest"] | DataFrame
OffsetBound = datetime | DataFrame | None

KAFKA_SCHEME = "kafka://"
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "msg_timestamp_type",
}
# Sentinel offsets that Spark's Kafka connector uses for earliest (-2) and latest (-1).
_KAFKA_OPEN_OFFSET = {"starting": -2, "ending": -1}
# Exclude Kafka's internal topics, which start with an underscore.
_KAFKA_USER_TOPICS = "[^_].*"
# The connector sets the record timestamp at send time, so this header preserves the original timestamp.
SOURCE_TIME_HEADER = "source-time-micros"
_CREATE_TIME_TYPE = 0
# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33
_PART_FILE_PATTERN = re.compile(r"part-([0-9]+)-")
_DELIVERY_DIR_PATTERN = re.compile(r"(?P<first_offset>[0-9]{19})-(?P<token>.+)")


class Broker(ABC):
    """Interface for publishing and reading messages. Reads cover all topics if none are specified."""

    @abstractmethod
    def scan(
        self, *topics: str, start: OffsetBound = None, end: OffsetBound = None
    ) -> DataFrame:
        """Read the available messages as a batch, from `start` (inclusive) to `end` (exclusive).

        A bound is an offsets DataFrame, or a timestamp that resolves to each partition's first offset at
        or after that time. The range is always offset-based, so older messages within it are included.
        """

    @abstractmethod
    def subscribe(
        self,
        *topics: str,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Read messages as a stream. Partitions missing from the `start` offsets are read from the beginning.

        `latest` requires the consumer's `checkpoint`, so that a restart reuses the first run's starting offsets.
        """

    @abstractmethod
    def publish(
        self,
        messages: DataFrame,
        topic: str | None = None,
        token: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        """Publish each row's `msg_value` to `topic` (default: its `topic` column) and block until all are durable.

        `msg_key` and `msg_timestamp` are optional. `token` is an idempotency key for brokers that can
        deduplicate writes. Messages with the same key are delivered sorted by the `order` columns.
        """

    def publish_stream(
        self,
        messages: DataFrame,
        checkpoint: str,
        topic: str | None = None,
        trigger: Trigger = AVAILABLE_NOW,
        order: Sequence[str] | None = None,
    ) -> StreamingQuery:
        """Publish each micro-batch. Messages read from a broker keep their source order unless `order` is set."""
        if order is None:
            order = [
                name
                for name in MESSAGE_ID_COLUMNS
                if name in messages.columns and "msg_offset" in messages.columns
            ]

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = get_current_query_id(batch.sparkSession)
            self.publish(batch, topic, query_id and f"{query_id}-{batch_id}", order)

        return write_to_sinks(messages, [publish_batch], checkpoint, trigger)


@dataclass(frozen=True)
class FolderBroker(Broker):
    """Broker that stores topics as Parquet files under `path`, as an archive of or substitute for a real broker.

    Each publish atomically adds one subdirectory, and reusing a token is a no-op. Concurrent publishers
    are not supported. Each task assigns offsets from its own range, so they are unique and increase across
    publishes but are not contiguous. Publishing therefore shuffles only when ordering is required, and
    even then a hot key is split across tasks. An existing `msg_partition` is preserved.
    """

    spark: SparkSession
    path: str
    partitions: int = 16
    files_per_batch: int | None = None

    def scan(
        self, *topics: str, start: OffsetBound = None, end: OffsetBound = None
    ) -> DataFrame:
        messages = _filter_topics(self._read(self.path), topics)
        start_offsets, end_offsets = (
            (
                get_offsets_for_time(messages, bound)
                if isinstance(bound, datetime)
                else bound
            )
            for bound in (start, end)
        )
        if isinstance(end, datetime):
            # Redundant with the offset filter, but Parquet can push this predicate down and skip later days.
            messages = messages.filter(F.col("msg_timestamp") < end)
        return filter_offset_range(messages, start_offsets, end_offsets)

    def subscribe(
        self,
        *topics: str,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        _validate_start(start)
        backlog = self.scan(*topics)
        messages = _filter_topics(
            read_parquet_stream(
                self.spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
            ),
            topics,
        )
        return spread(
            filter_offset_range(
                messages, self._first_start(start, backlog, checkpoint)
            ),
            like=backlog,
        )

    def publish(
        self,
        messages: DataFrame,
        topic: str | None = None,
        token: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        directory = AtomicDirectory(self.spark, self.path)
        entries = directory.names()
        token = token or uuid.uuid4().hex
        if any(
            match and match["token"] == token
            for match in map(_DELIVERY_DIR_PATTERN.fullmatch, entries)
        ):
            return
        first_offset = self._next_offset(directory, entries)
        if order:
            messages = messages.repartitionByRange(*order).sortWithinPartitions(*order)
        # Route null-key messages by Spark partition ID to keep the lines of a file in order.
        routing_key = F.when(F.isnull("msg_key"), F.spark_partition_id()).otherwise(
            F.xxhash64("msg_key")
        )
        partition = _column_or_default(
            messages, "msg_partition", F.pmod(routing_key, F.lit(self.partitions))
        )
        records = _normalize_messages(messages, topic).select(
            *("msg_key", "msg_value", "topic", "msg_timestamp"),
            partition.cast("int").alias("msg_partition"),
            (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
            F.lit(_CREATE_TIME_TYPE).alias("msg_timestamp_type"),
        )
        directory.add_table(f"{first_offset:019d}-{token}", records)

    def _next_offset(self, directory: AtomicDirectory, entries: Sequence[str]) -> int:
        """Derive the next offset from the latest publish's directory and file names, scanning only external files."""
        first_offsets = {
            match.string: int(match["first_offset"])
            for match in map(_DELIVERY_DIR_PATTERN.fullmatch, entries)
            if match
        }
        next_offset = 0
        if latest_dir := max(first_offsets, default=None):
            max_task_index = max(
                (
                    int(_PART_FILE_PATTERN.match(name)[1])
                    for name in directory.names(latest_dir)
                ),
                default=0,
            )
            next_offset = first_offsets[latest_dir] + (max_task_index + 1 << _ROW_BITS)
        if external_paths := [
            directory / name for name in entries if name not in first_offsets
        ]:
            next_offset = max(
                next_offset,
                self._read(*external_paths).agg(F.max("msg_offset") + 1).first()[0]
                or 0,
            )
        return next_offset

    def _first_start(
        self, start: StartPosition, backlog: DataFrame, checkpoint: str | None
    ) -> DataFrame | None:
        """Return the starting offsets of this checkpoint's first run, or None to read from the beginning."""
        if isinstance(start, str):
            if start == "latest" and checkpoint is None:
                raise ValueError(
                    "Starting at the latest position needs the consumer's checkpoint."
                )
            start = get_end_offsets(backlog) if start == "latest" else None
        if checkpoint is None:
            return start
        checkpoint_dir = AtomicDirectory(self.spark, checkpoint)
        if start is not None and not checkpoint_dir.names():
            checkpoint_dir.add_table("start_positions", start)
        return (
            self.spark.read.parquet(checkpoint_dir / "start_positions")
            if checkpoint_dir.holds("start_positions")
            else None
        )

    def _read(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )


@dataclass(frozen=True)
class KafkaBroker(Broker):
    """Broker backed by Spark's Kafka connector. Extra `options` are passed through to the connector.

    Delivery is at-least-once. Seeking requires an offset for every partition, so set `partition_counts`
    per topic when using explicit offsets; otherwise the topics are read from the beginning and filtered.
    Kafka assigns offsets on arrival, so an ordered publish sends all of a batch's messages for a given
    key through a single task.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_counts: Mapping[str, int] = field(default_factory=dict)

    def scan(
        self, *topics: str, start: OffsetBound = None, end: OffsetBound = None
    ) -> DataFrame:
        return self._load(
            self.spark.read, topics, {"starting": start, "ending": end}, {}
        )

    def subscribe(
        self,
        *topics: str,
        start: StartPosition = "earliest",
        checkpoint: str | None = None,
    ) -> DataFrame:
        _validate_start(start)
        if isinstance(start, DataFrame):
            return self._load(
                self.spark.readStream,
                topics,
                {"starting": start},
                {"startingOffsets": "earliest"},
            )
        return self._load(self.spark.readStream, topics, {}, {"startingOffsets": start})

    def publish(
        self,
        messages: DataFrame,
        topic: str | None = None,
        token: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        normalized = _normalize_messages(messages, topic)
        if order:
            normalized = normalized.repartition(
                "topic", "msg_key"
            ).sortWithinPartitions(*order)
        header = f"struct('{SOURCE_TIME_HEADER}' AS key, binary(string(unix_micros(msg_timestamp))) AS value)"
        records = normalized.selectExpr(
            "msg_key AS key",
            "msg_value AS value",
            "topic",
            f"array({header}) AS headers",
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            **self.options,
        }
        records.write.format("kafka").options(**options).mode("append").save()

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        topics: Sequence[str],
        bounds: Mapping[str, OffsetBound],
        options: Mapping[str, str],
    ) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": _KAFKA_USER_TOPICS}
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **subscription,
            **options,
        }
        can_seek = bool(topics) and all(
            topic in self.partition_counts for topic in topics
        )
        filter_bounds = {}
        for prefix, bound in bounds.items():
            if isinstance(bound, datetime):
                options[f"{prefix}Timestamp"] = str(int(bound.timestamp() * 1000))
                options["startingOffsetsByTimestampStrategy"] = "latest"
            elif bound is not None and can_seek:
                options[f"{prefix}Offsets"] = self._offsets_option(
                    topics, bound, _KAFKA_OPEN_OFFSET[prefix]
                )
            else:
                filter_bounds[prefix] = bound
        messages = reader.format("kafka").options(**options | dict(self.options)).load()
        header = f"get(filter(headers, header -> header.key = '{SOURCE_TIME_HEADER}'), 0).value"
        source_time = F.expr(
            f"coalesce(timestamp_micros(try_cast(string({header}) AS BIGINT)), timestamp)"
        )
        renamed = (
            messages.withColumn("timestamp", source_time)
            .drop("headers")
            .withColumnsRenamed(_KAFKA_COLUMNS)
        )
        return filter_offset_range(
            renamed, filter_bounds.get("starting"), filter_bounds.get("ending")
        )

    def _offsets_option(
        self, topics: Sequence[str], offsets_df: DataFrame, default_offset: int
    ) -> str:
        offsets = {
            topic: dict.fromkeys(range(self.partition_counts[topic]), default_offset)
            for topic in topics
        }
        for topic, partition_offsets in offsets.items():
            is_valid_partition = F.col("msg_partition").between(
                0, len(partition_offsets) - 1
            )
            topic_offsets = offsets_df.filter(
                (F.col("topic") == topic) & is_valid_partition
            )
            partition_offsets.update(
                topic_offsets.select("msg_partition", "next_offset").take(
                    len(partition_offsets)
                )
            )
        return json.dumps(offsets)


def open_broker(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    partition_counts: Mapping[str, int] | None = None,
    batch_size: int | None = None,
) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, or a `FolderBroker` for any other address.

    `batch_size` limits the number of Kafka messages or Parquet files per micro-batch.
    """
    if not address.startswith(KAFKA_SCHEME):
        return FolderBroker(spark, address, files_per_batch=batch_size)
    options = {
        **({"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}),
        **(options or {}),
    }
    return KafkaBroker(
        spark, address.removeprefix(KAFKA_SCHEME), options, partition_counts or {}
    )


def open_stored_broker(spark: SparkSession, data_dir: str) -> FolderBroker:
    """Return a broker that reads from the `topic_messages` table."""
    return FolderBroker(spark, table_path(data_dir, "topic_messages"))


def _validate_start(start: StartPosition) -> None:
    if not isinstance(start, DataFrame) and start not in ("earliest", "latest"):
        raise ValueError(
            f"Cannot start at {start!r}: give 'earliest', 'latest' or positions."
        )


def _filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def _normalize_messages(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages.withColumns(
        {
            "msg_key": _column_or_default(messages, "msg_key", F.lit(None)).cast(
                "binary"
            ),
            "msg_value": F.col("msg_value").cast("binary"),
            "topic": F.col("topic") if topic is None else F.lit(topic),
            "msg_timestamp": _column_or_default(
                messages, "msg_timestamp", F.current_timestamp()
            ),
        }
    )


def _column_or_default(messages: DataFrame, name: str, default: Column) -> Column:
    return F.col(name) if name in messages.columns else default
