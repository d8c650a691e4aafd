"""Base classes for streaming jobs that maintain tables incrementally.

These jobs accept arbitrarily late data, so their state cannot be evicted by a watermark.
They therefore store state in the tables they write rather than in executor memory, and each
micro-batch writes only its own changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.schemas import QUOTES_TOPIC
from tickloom.sinks.delivery import (
    AVAILABLE_NOW,
    Trigger,
    claim_for_stream,
    write_to_sinks,
)
from tickloom.sinks.parquet import AppendTable
from tickloom.sinks.upsert import Sharding, Transform, UpsertTable
from tickloom.sources.brokers import open_stored_broker
from tickloom.workspace import new_scratch_path, short_lived_tables


@dataclass
class StreamJob(ABC):
    """Streaming job that stores its tables and checkpoint under `path` and resumes from there on restart.

    Lowering `shard_hours` or raising `buckets` reduces the data scanned by lookups at the cost of more
    files. Neither can be changed after the first write.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    shard_hours: int = 24
    buckets: int = 8

    topics: ClassVar[tuple[str, ...]] = (QUOTES_TOPIC,)
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to `write`."""

    @abstractmethod
    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last written batch. Safe to call while the job is running."""

    def start(
        self, source: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return write_to_sinks(
            self.prepare(source),
            [self.write],
            f"{self.path}/checkpoint",
            trigger,
            self.output_mode,
        )

    def run(self, source: DataFrame, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
        """Process the `source` stream until the query terminates, then return the result."""
        self.start(source, trigger).awaitTermination()
        return self.read()

    @classmethod
    def over_stored_topics(
        cls, spark: SparkSession, data_dir: str, **settings
    ) -> DataFrame:
        """Run the job from scratch on the `topic_messages` table and return the result."""
        job = cls(spark, new_scratch_path(spark, cls.__name__), **settings)
        return job.run(open_stored_broker(spark, data_dir).subscribe(*cls.topics))

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/{name}", schema)

    def table_by_time(
        self, name: str, schema: str, time_column: Column | str, combine: Transform
    ) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.path}/{name}",
            schema,
            Sharding.by_time(time_column, self.shard_hours),
            combine,
        )

    def table_by_key(
        self, name: str, schema: str, key_column: str, combine: Transform
    ) -> UpsertTable:
        sharding = Sharding.by_hash(key_column, buckets=self.buckets)
        return UpsertTable(self.spark, f"{self.path}/{name}", schema, sharding, combine)


class AppendJob(StreamJob):
    """Streaming job that writes each micro-batch to a single append-only table with the given `schema`."""

    schema: ClassVar[str]

    @cached_property
    def table(self) -> AppendTable:
        return self.append_table("rows", self.schema)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        self.table(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class UpsertJob(StreamJob):
    """Streaming job that maintains a mergeable aggregate of all its input in a single table."""

    @abstractmethod
    def open_table(self) -> UpsertTable: ...

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows with the table's schema to one per key. Must be commutative and associative."""

    def summarise(self, batch: DataFrame) -> DataFrame:
        """Convert a prepared micro-batch to rows with the table's schema."""
        return batch

    @cached_property
    def table(self) -> UpsertTable:
        return self.open_table()

    def write(self, batch: DataFrame, batch_id: int) -> None:
        claim_for_stream(self.table.folder)
        if not self.table.has_applied(batch_id):
            with short_lived_tables(self.spark):
                self.table.upsert(self.summarise(batch), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
