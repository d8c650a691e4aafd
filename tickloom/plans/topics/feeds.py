"""Delivery reconciliation, gap detection and deduplication of each feed's messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import seconds_between
from tickloom.functions.values import digest, decode_utf8
from tickloom.operators.lookups import lookup_join
from tickloom.operators.ordered import Ordering, burst_key, merge_runs, with_lead
from tickloom.schemas import MESSAGE_ID_COLUMNS, MESSAGE_ORDER
from tickloom.sources.api import POLL_INTERVAL_SECONDS
from tickloom.sources.http import OK
from tickloom.sources.tables import read_table
from tickloom.workspace import prevent_broadcast, new_scratch_path, store


def reconcile_deliveries(
    calls: DataFrame, feeds: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count fetched snapshots that were delivered, missing or duplicated, per topic and feed name.

    Fetches are matched to messages on topic, feed name and timestamp. Only the time range of the call log
    is audited; a keyed message in that range with no matching fetch is `unexplained`.
    """
    feed_names = feeds.select("feed_id", "topic", "feed_name")
    fetches = lookup_join(
        calls.filter(F.col("status") == OK),
        feed_names,
        ["feed_id"],
        salt=["response_id"],
    )
    first_call, last_call = (
        calls.agg(agg_func("requested_at")).scalar() for agg_func in (F.min, F.max)
    )
    deliveries = messages.filter(
        F.isnotnull("msg_key") & F.col("msg_timestamp").between(first_call, last_call)
    )
    events = fetches.selectExpr(
        "topic", "feed_name", "requested_at AS msg_timestamp", "true AS is_fetch"
    ).unionByName(
        deliveries.select(
            "topic",
            decode_utf8("msg_key").alias("feed_name"),
            "msg_timestamp",
            F.expr("false AS is_fetch"),
        )
    )
    return (
        events.groupBy("topic", "feed_name", "msg_timestamp")
        .agg(
            F.expr("count_if(is_fetch) AS sent"),
            F.expr("count_if(NOT is_fetch) AS found"),
        )
        .groupBy("topic", "feed_name")
        .agg(
            F.expr("sum(sent) AS fetched"),
            F.expr("sum(least(sent, found)) AS delivered"),
            F.expr("sum(greatest(sent - found, 0)) AS missing"),
            F.expr("sum(IF(sent > 0, greatest(found - sent, 0), 0)) AS extra_copies"),
            F.expr("sum(IF(sent = 0, found, 0)) AS unexplained"),
        )
    )


def find_feed_gaps(
    messages: DataFrame, feeds: DataFrame, missed_polls: int = 3
) -> DataFrame:
    """Find gaps longer than `missed_polls` poll intervals between a feed's message and its next, or the end of the log.

    A feed with no messages gets one row with null timestamps.
    """
    poll_interval = (
        F.when(F.col("pause_seconds") > 0, F.col("pause_seconds"))
        .otherwise(POLL_INTERVAL_SECONDS)
        .cast("bigint")
    )
    expected_feeds = feeds.select(
        "feed_id",
        "topic",
        F.col("feed_name").cast("binary").alias("msg_key"),
        (poll_interval * missed_polls).alias("patience"),
    )
    join_keys = ["topic", "msg_key"]
    feed_messages = lookup_join(
        messages, expected_feeds, join_keys, salt=MESSAGE_ID_COLUMNS
    )
    message_times = feed_messages.selectExpr(
        "msg_timestamp AS last_seen", "feed_id", "patience"
    ).distinct()
    # A single outer join would cover both cases, but a skewed key cannot be split on its nullable side.
    unmatched_feeds = expected_feeds.join(
        messages.select(*join_keys).distinct(), join_keys, "left_anti"
    ).drop(*join_keys)
    heartbeats = message_times.unionByName(unmatched_feeds, allowMissingColumns=True)
    log_end_ts = messages.agg(F.max("msg_timestamp")).scalar()
    gaps = (
        with_lead(
            heartbeats,
            Ordering.by_time(["feed_id"], "last_seen"),
            resumed_at="last_seen",
        )
        .withColumn(
            "silent_seconds",
            seconds_between("last_seen", F.coalesce("resumed_at", log_end_ts)),
        )
        .filter("last_seen IS NULL OR silent_seconds > patience")
    )
    # A feed's gaps start at least three seconds apart, so the log's time range bounds the window partition size.
    gap_no = (
        F.row_number()
        .over(Window.partitionBy("feed_id").orderBy("last_seen"))
        .cast("bigint")
    )
    return gaps.select(
        "feed_id",
        gap_no.alias("silence_no"),
        "last_seen",
        "resumed_at",
        "silent_seconds",
    )


def drop_consecutive_duplicates(messages: DataFrame) -> DataFrame:
    """Drop messages that repeat their feed's previous payload, and add `repeats` and `last_seen` to the rest.

    Keyless messages belong to no feed and are always kept. Digests are used to avoid sorting full payloads.
    """

    def is_same_payload(window: WindowSpec) -> Column:
        return F.lag("digest").over(window) == F.col("digest")

    polls = messages.filter("msg_key IS NOT NULL").select(
        "topic",
        "msg_key",
        F.struct(*MESSAGE_ORDER).alias("first"),
        digest("msg_value").alias("digest"),
        F.expr("msg_timestamp AS last_seen"),
        F.expr("1L AS n_polls"),
    )
    aggregations = {
        "first": F.min,
        "digest": F.min,
        "last_seen": F.max,
        "n_polls": F.sum,
    }
    resend_key = burst_key("last_seen", "first.msg_partition", "first.msg_offset")
    ordering = Ordering.by_time(["topic", "msg_key"], "last_seen", "first")
    runs = merge_runs(polls, ordering, is_same_payload, aggregations, burst=resend_key)
    run_starts = runs.selectExpr(
        "topic",
        "first.msg_partition",
        "first.msg_offset",
        "n_polls - 1 AS repeats",
        "last_seen",
    )
    keyless = messages.filter("msg_key IS NULL").selectExpr(
        "*", "0L AS repeats", "msg_timestamp AS last_seen"
    )
    return keyless.unionByName(
        prevent_broadcast(messages).join(run_starts, list(MESSAGE_ID_COLUMNS))
    )


def write_deduplicated_log(messages: DataFrame, path: str) -> DataFrame:
    """Write the output of `drop_consecutive_duplicates` to `path`, readable as a folder broker, and return it."""
    return store(drop_consecutive_duplicates(messages), path)


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the producer's call log against the topic messages."""
    return reconcile_deliveries(
        *(
            read_table(spark, data_dir, name)
            for name in ("api_responses", "feeds", "topic_messages")
        )
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a configured feed published nothing for more than three poll intervals."""
    return find_feed_gaps(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "feeds"),
    )


def drop_unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each feed's consecutive snapshots and report how long each remained unchanged."""
    deduplicated = write_deduplicated_log(
        read_table(spark, data_dir, "topic_messages"),
        new_scratch_path(spark, "shrunk-log"),
    )
    return deduplicated.select(
        *MESSAGE_ID_COLUMNS, "msg_timestamp", "repeats", "last_seen"
    )
