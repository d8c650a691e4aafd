"""Parquet sinks with exactly-once semantics across stream restarts and job reruns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.folders import AtomicDirectory
from tickloom.sinks.delivery import AVAILABLE_NOW, Trigger, claim_for_stream
from tickloom.sources.tables import read_parquet_stream
from tickloom.workspace import new_scratch_path


def parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a stream to `path` using Spark's file sink, whose metadata log hides uncommitted files."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return writer.partitionBy(*partition_by).start(path)


def materialize_stream(stream: DataFrame, label: str) -> DataFrame:
    """Write a stream's available data to the shared scratch directory and read it back as a batch DataFrame."""
    spark = stream.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    parquet_sink(
        stream, f"{scratch_dir}/rows", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{scratch_dir}/rows")


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write with dynamic partition overwrite, replacing only the partitions present in `df`."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


class AppendTable:
    """An append-only Parquet table partitioned by batch id, for streams that write to multiple sinks.

    Batch ids come from the stream's checkpoint, so a table must always be written from the same checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.folder = AtomicDirectory(spark, path)
        self.schema = StructType.fromDDL(schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        claim_for_stream(self.folder)
        self.append(batch, batch_id)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch under a caller-supplied id, skipping it if that id already exists."""
        self.folder.add_table(
            f"batch_id={batch_id}", batch.select(*self.schema.names).to(self.schema)
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if `batch_id` is given."""
        self.folder.create()
        path = (
            self.folder.path
            if batch_id is None
            else self.folder / f"batch_id={batch_id}"
        )
        return self.folder.spark.read.schema(self.schema).parquet(path).drop("batch_id")

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        self.folder.create()
        return read_parquet_stream(
            self.folder.spark, self.folder.path, self.schema.toDDL()
        )
