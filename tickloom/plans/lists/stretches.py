"""Split feeds into segments of consecutive snapshots, each small enough to fit in one task.

No fixed duration suits every feed: short segments add too many boundaries to a low-volume feed, and long ones
cause skew on a high-volume feed. A small feed is therefore one segment, and a large one is split by its peak rate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, time_slot
from tickloom.schemas import SNAPSHOT_KEYS
from tickloom.workspace import MAX_BROADCAST_ROWS, materialize

SEGMENT_KEYS = ("feed_id", "stretch")
# Lower than usual, because a task sorts its rows by time and again by symbol, and also holds one side of a join.
ROWS_PER_TASK = 200_000
# Several segments per task keep row counts roughly balanced across tasks.
STRETCHES_PER_TASK = 8


class FeedSegments:
    """Per-feed time segments, sized from an archive's `snapshots` and their `n_rows` counts."""

    def __init__(self, snapshots: DataFrame) -> None:
        hourly_counts = snapshots.groupBy(
            "feed_id", time_slot("snapshot_ts", HOUR)
        ).agg(F.sum("n_rows").alias("in_hour"))
        feed_sizes = hourly_counts.groupBy("feed_id").agg(
            F.sum("in_hour").alias("n_rows"), F.max("in_hour").alias("hourly_peak")
        )
        feeds = materialize(feed_sizes, "feed-sizes")
        total_rows = feeds.agg(F.sum("n_rows")).first()[0] or 0

        shuffle_partitions = int(
            snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._tasks = max(math.ceil(total_rows / ROWS_PER_TASK), shuffle_partitions)
        rows_per_segment = total_rows / (self._tasks * STRETCHES_PER_TASK)
        # Safe to broadcast: fewer than MAX_BROADCAST_ROWS feeds can exceed this threshold at any archive size.
        large_feeds = feeds.filter(
            F.col("n_rows") > max(rows_per_segment, total_rows / MAX_BROADCAST_ROWS)
        )
        self._lengths = large_feeds.select(
            "feed_id",
            (HOUR * rows_per_segment / F.col("hourly_peak")).alias("_seconds"),
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the segment ID `stretch`, non-decreasing over time per feed. Drop rows with a null feed or timestamp."""
        return (
            rows.dropna(subset=list(SNAPSHOT_KEYS))
            .join(F.broadcast(self._lengths), "feed_id", "left")
            .withColumn(
                "stretch",
                F.expr("zeroifnull(floor(unix_seconds(snapshot_ts) / _seconds))"),
            )
            .drop("_seconds")
        )

    def shuffle(self, history: DataFrame) -> DataFrame:
        """Assign segment IDs and repartition by segment, scaling the partition count with the archive size."""
        return self.label(history).repartition(self._tasks, *SEGMENT_KEYS)
