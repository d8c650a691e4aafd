"""Topic offset utilities. An offsets DataFrame has the columns `topic`, `msg_partition` and `next_offset`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.picking import last_per
from tickloom.schemas import PARTITION_KEYS
from tickloom.workspace import broadcast_if_small

OFFSETS_SCHEMA = "topic STRING, msg_partition INT, next_offset BIGINT"


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's end offset, one past its last message."""
    return messages.groupBy(*PARTITION_KEYS).agg(
        F.expr("max(msg_offset) + 1 AS next_offset")
    )


def get_offsets_for_time(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's first offset at or after `timestamp`, or its end offset if there is none."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone.")
    first_offset = F.min(
        F.when(F.col("msg_timestamp") >= timestamp, F.col("msg_offset"))
    )
    return messages.groupBy(*PARTITION_KEYS).agg(
        F.coalesce(first_offset, F.max("msg_offset") + 1).alias("next_offset")
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the most recently committed offset per `consumer_group` and partition, even if it is a rewind."""
    keys = ["consumer_group", *PARTITION_KEYS]
    return last_per(commits, keys, ["committed_at", "commit_id"]).select(
        *keys, "next_offset"
    )


def get_committed_offsets(commits: DataFrame, consumer_group: str) -> DataFrame:
    return get_latest_commits(
        commits.filter(F.col("consumer_group") == consumer_group)
    ).drop("consumer_group")


def filter_offset_range(
    messages: DataFrame, start: DataFrame | None, end: DataFrame | None = None
) -> DataFrame:
    """Filter messages to offsets in [`start`, `end`). A partition missing from a bound is unbounded on that side."""
    columns = messages.columns
    for offsets, comparison in ((start, ">="), (end, "<")):
        if offsets is not None:
            joined = messages.join(
                broadcast_if_small(offsets), list(PARTITION_KEYS), "left"
            )
            messages = joined.filter(
                f"next_offset IS NULL OR msg_offset {comparison} next_offset"
            ).select(*columns)
    return messages
