"""Helpers for intermediate results, which are written to shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.folders import AtomicDirectory

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 1_000_000

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_block")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a scratch table to truncate lineage and give the planner accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, label)
    materialized = store(rows, path, partition_by)
    _scoped_scratch_paths.get([]).append(path.rpartition("/")[2])
    return materialized


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in this context, so streams do not accumulate them."""
    table_names: list[str] = []
    token = _scoped_scratch_paths.set(table_names)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for name in table_names:
            AtomicDirectory(spark, get_shared_root(spark)).discard(name)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize `rows` and add a broadcast hint if the row count is at most `max_rows`.

    Assumes narrow rows. Larger inputs get no hint and fall back to a shuffle join.
    """
    materialized = materialize(rows, "lookup")
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so the planner does not broadcast highly compressed data based on its size on disk."""
    return rows.hint("merge")


def spread(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition across all cores if the input has too few partitions. Large inputs are not shuffled.

    Repartitioning does not preserve row order, so order-dependent callers must sort explicitly.
    A streaming DataFrame has no partition count, so pass a batch read of the same files as `like`.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism) if 0 < num_partitions < parallelism / 2 else rows
    )


def estimate_num_partitions(rows: DataFrame, weight: int = 1) -> int:
    """Estimate how many partitions `rows` needs for each to be sorted in memory. Triggers a count.

    Use a `weight` of 1 for narrow rows that are sorted once. Increase it for wider rows or multiple in-memory copies.
    """
    return max(math.ceil(rows.count() * weight / ROWS_PER_TASK), 1)


def repartition_by_row_count(rows: DataFrame, *keys: str, weight: int = 1) -> DataFrame:
    """Repartition by `keys` into at least one partition per core, scaling up with the row count.

    Spark sizes tasks by compressed bytes, which is a poor estimate of memory usage for repetitive data.
    """
    return rows.repartition(
        max(
            estimate_num_partitions(rows, weight),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` on the executors for the duration of the context. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
