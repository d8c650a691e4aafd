"""Quota usage, health and outage reports for the quote API. Each log row represents one call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, add_seconds, utc_date
from tickloom.functions.values import null_unless
from tickloom.operators.lookups import lookup_join
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    burst_key,
    merge_runs,
    with_running_aggregates,
)
from tickloom.operators.quantiles import values_at_ranks
from tickloom.sources.api import CALLS_PER_DAY
from tickloom.sources.http import OK, TOO_MANY_REQUESTS
from tickloom.sources.tables import read_table


def compute_quota_usage(
    calls: DataFrame, feeds: DataFrame, calls_per_day: int = CALLS_PER_DAY
) -> DataFrame:
    """Compute the call count, peak rolling 24-hour usage and minimum polling interval per API key and day.

    API keys are hashed first, so no raw key reaches a shuffle or the output. Each call emits a +1 event
    when it is made and a -1 event a day later, which turns the sliding count into a running sum.
    """
    key_hashes = feeds.filter("api_key IS NOT NULL").select(
        "feed_id", F.sha2("api_key", 256).alias("key_hash")
    )
    keyed_calls = lookup_join(calls, key_hashes, ["feed_id"], salt=["response_id"])
    call_event = F.struct(F.col("requested_at").alias("moment"), F.lit(1).alias("step"))
    expiry_event = F.struct(
        add_seconds("requested_at", DAY).alias("moment"), F.lit(-1).alias("step")
    )
    usage_deltas = (
        keyed_calls.select("key_hash", F.inline(F.array(call_event, expiry_event)))
        .groupBy("key_hash", "moment")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step > 0) AS n_calls"))
    )
    daily_usage = (
        with_running_aggregates(
            usage_deltas,
            Ordering.by_time(["key_hash"], "moment"),
            load=RunningAggregate.sum("step"),
        )
        .filter("n_calls > 0")
        .groupBy("key_hash", utc_date("moment").alias("call_date"))
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.max("load").alias("peak_load"),
            F.sum(
                F.when(F.col("load") > calls_per_day, F.col("n_calls")).otherwise(0)
            ).alias("calls_over"),
        )
    )
    active_feeds = keyed_calls.select(
        "key_hash", "feed_id", utc_date("requested_at").alias("call_date")
    ).distinct()
    feed_counts = active_feeds.groupBy("key_hash", "call_date").agg(
        F.count("*").alias("n_feeds")
    )
    min_interval = (F.col("n_feeds") * (DAY / calls_per_day)).alias("min_pause_seconds")
    return daily_usage.join(feed_counts, ["key_hash", "call_date"]).select(
        "key_hash",
        "call_date",
        "n_calls",
        "n_feeds",
        "peak_load",
        "calls_over",
        min_interval,
    )


def compute_feed_health(calls: DataFrame) -> DataFrame:
    """Compute call counts by outcome, retry counts and exact p50 and p95 latency per feed and day."""
    group_keys = ["feed_id", "call_date"]
    dated_calls = calls.withColumn("call_date", utc_date("requested_at"))
    outcome_counts = dated_calls.groupBy(*group_keys).agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("status") == OK).alias("n_ok"),
        F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("n_throttled"),
        F.count_if(F.isnull("status")).alias("n_timeouts"),
        F.count_if(~F.col("status").isin(OK, TOO_MANY_REQUESTS)).alias("n_errors"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
    )
    latencies = values_at_ranks(
        dated_calls.filter("elapsed_ms >= 0"),
        group_keys,
        "elapsed_ms",
        p50_ms=lambda n: F.ceil(n * 50 / 100),
        p95_ms=lambda n: F.ceil(n * 95 / 100),
    )
    return outcome_counts.join(latencies.drop("n_values"), group_keys, "left")


def find_outages(calls: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least `min_failures` consecutive failed calls per feed, with their recovery times."""

    def previous_call_failed(window: WindowSpec) -> Column:
        return F.lag("recovered_at").over(window).isNull()

    # A run is any number of failures plus the success that ends them. Each call starts as its own run.
    is_success = F.col("status").eqNullSafe(OK)
    initial_runs = calls.select(
        "feed_id",
        F.struct("requested_at", "response_id", "status").alias("first"),
        null_unless(~is_success, "requested_at").alias("last_failed_at"),
        (~is_success).cast("bigint").alias("failed_calls"),
        null_unless(is_success, "requested_at").alias("recovered_at"),
    )
    merge_aggs = {
        "first": F.min,
        "last_failed_at": F.max,
        "failed_calls": F.sum,
        "recovered_at": F.max,
    }
    order_cols = ("first.requested_at", "first.response_id")
    runs = merge_runs(
        initial_runs,
        Ordering.by_time(["feed_id"], *order_cols),
        previous_call_failed,
        merge_aggs,
        burst_key(*order_cols),
    )
    return runs.filter(F.col("failed_calls") >= min_failures).selectExpr(
        "feed_id",
        "first.response_id AS first_response_id",
        "first.requested_at AS started_at",
        "first.status AS first_status",
        "last_failed_at",
        "failed_calls",
        "recovered_at",
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each API key's usage of its 24-hour call quota."""
    return compute_quota_usage(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "feeds"),
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, failures, retries and response times per feed and day."""
    return compute_feed_health(read_table(spark, data_dir, "api_responses"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a feed had three or more consecutive failed calls."""
    return find_outages(read_table(spark, data_dir, "api_responses"))
