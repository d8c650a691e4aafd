"""Start streaming queries that write each micro-batch to one or more sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.folders import AtomicDirectory
from tickloom.sinks.console import ConsoleSink
from tickloom.workspace import cached

Sink = Callable[[DataFrame, int], None]
Trigger = Mapping[str, bool | str]

# Process all currently available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def processing_time_trigger(seconds: float = 0) -> Trigger:
    """Return a trigger that fires every `seconds` until stopped; 0 fires as soon as new data arrives."""
    return {"processingTime": f"{round(seconds * 1000)} milliseconds"}


def write_to_sinks(
    stream: DataFrame,
    sinks: Sequence[Sink],
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that computes each micro-batch once and writes it to every sink in order.

    After a failure, the restarted query replays the batch to all sinks with the same batch id.
    Persistent sinks skip or overwrite batches they already have, so all end up with the same rows.
    """
    # Console sinks read only a few rows, which does not justify caching the whole batch.
    should_cache = sum(not isinstance(sink, ConsoleSink) for sink in sinks) > 1

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) if should_cache else nullcontext():
            for sink in sinks:
                sink(batch, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def get_current_query_id(spark: SparkSession) -> str | None:
    """Return the streaming query id, which the checkpoint preserves across restarts, or None outside a sink."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def claim_for_stream(directory: AtomicDirectory) -> None:
    """Claim a directory for the current query. Raise if another wrote to it, as new batches would look like replays."""
    query_id = get_current_query_id(directory.spark)
    if query_id is None or directory.holds(f"_stream-{query_id}"):
        return
    if directory.names():
        raise RuntimeError(
            f"{directory.path} was not written from this checkpoint. Use its own, or a new folder."
        )
    directory.add_text(f"_stream-{query_id}", "")
