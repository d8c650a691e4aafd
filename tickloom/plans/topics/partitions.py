"""Topic partition health: offset gaps, out-of-order messages and consumer lag. Payloads are never read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, MINUTE, seconds_between
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_lag,
    with_running_aggregates,
)
from tickloom.operators.pairs import tiled_join
from tickloom.schemas import MESSAGE_ID_COLUMNS, PARTITION_KEYS
from tickloom.sources.offsets import get_latest_commits
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize

WATERMARK_DELAYS_SECONDS = (0, 5, MINUTE, 6 * MINUTE, HOUR, DAY)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find each range of missing offsets between two messages in a partition, with the timestamps on either side."""
    offset_order = Ordering.by_number(PARTITION_KEYS, "msg_offset")
    with_previous = with_lag(
        messages, offset_order, offset_before="msg_offset", ts_before="msg_timestamp"
    )
    return with_previous.filter("msg_offset > offset_before + 1").selectExpr(
        *PARTITION_KEYS,
        "offset_before + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - offset_before AS n_missing",
        "ts_before",
        "msg_timestamp AS ts_after",
    )


def compute_lateness(
    messages: DataFrame, delays_seconds: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Count the messages that would be dropped as late, per topic and watermark delay.

    Lateness is how far a message's timestamp lags the maximum timestamp seen so far in its partition.
    """
    offset_order = Ordering.by_number(PARTITION_KEYS, "msg_offset")
    lateness = seconds_between("msg_timestamp", "newest")
    late_counts = (
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.count_if(lateness > delay).alias("too_late"),
        )
        for delay in delays_seconds
    )
    return (
        with_running_aggregates(
            messages, offset_order, newest=RunningAggregate.max("msg_timestamp")
        )
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_messages"),
            F.max(lateness).alias("max_late_seconds"),
            F.array(*late_counts).alias("waits"),
        )
        .select("*", F.inline("waits"))
        .selectExpr(
            "topic",
            "wait_seconds",
            "n_messages",
            "too_late",
            "too_late / n_messages AS late_share",
            "max_late_seconds",
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each consumer group's committed offset and backlog for every partition of its topics.

    Offsets have gaps, so pending messages must be counted. All committed offsets are unioned with the messages
    as marker rows and share one reverse running count, which avoids joining every group with every message.
    """
    latest_commits = materialize(get_latest_commits(commits), "positions")
    markers = latest_commits.selectExpr(
        *PARTITION_KEYS, "next_offset AS msg_offset", "true AS is_mark"
    ).distinct()
    message_offsets = messages.selectExpr(
        *MESSAGE_ID_COLUMNS, "msg_timestamp", "false AS is_mark"
    )
    combined = message_offsets.unionByName(markers, allowMissingColumns=True)
    reverse_totals = with_running_aggregates(
        combined.withColumn("backwards", F.bitwise_not("msg_offset")),
        Ordering.by_number(PARTITION_KEYS, "backwards", "is_mark"),
        n_beyond=RunningAggregate.sum(F.expr("int(NOT is_mark)")),
        oldest_beyond=RunningAggregate.min("msg_timestamp"),
    )
    backlogs = reverse_totals.filter("is_mark").withColumnRenamed(
        "msg_offset", "next_offset"
    )
    partition_stats = messages.groupBy(*PARTITION_KEYS).agg(
        F.expr("min(msg_offset) AS start_offset"),
        F.expr("max(msg_offset) + 1 AS end_offset"),
        F.expr("count(*) AS n_messages"),
        F.expr("min(msg_timestamp) AS oldest"),
    )
    return (
        tiled_join(
            latest_commits.select("consumer_group", "topic").distinct(),
            materialize(partition_stats, "ends"),
            ["topic"],
        )
        .join(
            latest_commits.join(backlogs, [*PARTITION_KEYS, "next_offset"]),
            ["consumer_group", *PARTITION_KEYS],
            "left",
        )
        .selectExpr(
            "consumer_group",
            *PARTITION_KEYS,
            "next_offset",
            "end_offset",
            "IF(next_offset IS NULL, n_messages, n_beyond) AS pending",
            "IF(next_offset IS NULL, oldest, oldest_beyond) AS oldest_pending",
            """CASE WHEN next_offset IS NULL THEN 'no_commit'
                    WHEN next_offset < start_offset THEN 'expired'
                    WHEN next_offset > end_offset THEN 'ahead'
                    WHEN next_offset = end_offset THEN 'caught_up'
                    ELSE 'behind' END AS lag_state""",
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the stored topics."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lateness per topic, to help choose watermark delays."""
    return compute_lateness(read_table(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and flag committed offsets that are out of range."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "offset_commits"),
    )
