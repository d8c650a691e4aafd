"""Execute a stream of API calls under a rolling 24-hour rate limit per API key."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, add_seconds, time_slot
from tickloom.operators.lookups import lookup_join
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_running_aggregates,
)
from tickloom.sinks.parquet import AppendTable
from tickloom.sinks.upsert import Sharding, UpsertTable
from tickloom.sources.api import CALLS_PER_DAY, QuoteApi
from tickloom.streaming.jobs import StreamJob
from tickloom.workspace import materialize, short_lived_tables

CALL_SCHEMA = "response_id BIGINT, feed_id BIGINT, requested_at TIMESTAMP"
_CALL_ORDER = ("requested_at", "response_id")


@dataclass
class RateLimitedFetcher(StreamJob):
    """Executes each call (a `CALL_SCHEMA` row) whose key made fewer than `allowance` calls in the prior 24 hours.

    Calls must arrive ordered by time and id; calls for unknown feeds are ignored. Throttled calls never
    reach `api` and consume no quota. Failed calls do consume quota, so `api` must not retry internally.
    Feeds without an API key are not rate limited. Only hashes of the keys are stored.
    """

    feeds: DataFrame
    api: QuoteApi
    allowance: int = CALLS_PER_DAY

    @cached_property
    def calls(self) -> AppendTable:
        outcome_schema = (
            "made BOOLEAN, remaining INT, free_at TIMESTAMP, status INT, body STRING"
        )
        return self.append_table(
            "calls", f"{CALL_SCHEMA}, key_hash STRING, {outcome_schema}"
        )

    @cached_property
    def used(self) -> UpsertTable:
        schema = "key_hash STRING, requested_at TIMESTAMP"
        daily_sharding = Sharding.by_time("requested_at", 24)
        return UpsertTable(
            self.spark, f"{self.path}/used", schema, daily_sharding, lambda df: df
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("response_id", "feed_id", "requested_at")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables(self.spark):
            decisions = self._decide(batch)
            requests = decisions.filter("made").join(
                self.feeds.select("feed_id", "url", "api_key"), "feed_id"
            )
            responses = self.api.fetch(
                requests.withColumnRenamed("requested_at", "due")
            ).drop("requested_at")
            outcomes = responses.withColumnRenamed("due", "requested_at").unionByName(
                decisions.filter("NOT made"), True
            )
            # Persist responses before quota usage so that a replayed batch does not repeat API calls.
            self.calls(outcomes, batch_id)
        self.used.upsert(_get_quota_usage(self.calls.read(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return each call's `made` flag, `remaining` quota, earliest retry time (`free_at`) and response."""
        return self.calls.read().drop("requested_at", "key_hash")

    def _decide(self, batch: DataFrame) -> DataFrame:
        """Apply the rate limit day by day, since each depends on the previous one. Work within a day is parallel."""
        key_hashes = self.feeds.select(
            "feed_id", F.sha2("api_key", 256).alias("key_hash")
        )
        calls = lookup_join(batch, key_hashes, ["feed_id"], salt=["response_id"])
        calls = materialize(
            calls.withColumn("day", time_slot("requested_at", DAY)),
            "calls",
            partition_by=["day"],
        )
        days = sorted(calls.agg(F.collect_set("day")).first()[0])
        decisions_by_day = {}
        for day in days:
            usage = self.used.read({day - 1, day})
            usage = (
                usage.union(_get_quota_usage(decisions_by_day[day - 1]))
                if day - 1 in decisions_by_day
                else usage
            )
            limited_calls = calls.filter(
                F.isnotnull("key_hash") & (F.col("day") == day)
            )
            decisions_by_day[day] = apply_rate_limit(
                limited_calls, usage, self.allowance
            )
        unlimited_calls = calls.filter("key_hash IS NULL").selectExpr(
            "*", "true AS made", "int(NULL) AS remaining", "timestamp(NULL) AS free_at"
        )
        return reduce(DataFrame.unionByName, decisions_by_day.values(), unlimited_calls)


def apply_rate_limit(calls: DataFrame, usage: DataFrame, quota: int) -> DataFrame:
    """Add `made`, `remaining` and `free_at` to a single day's calls, given the prior quota `usage`.

    No call expires on the day it is made, so the quota left by prior usage is known at every instant.
    A call's slack is that quota minus its sequence number, and it is throttled exactly when the slack reaches
    a new negative minimum. Both are running aggregates, so even a hot key is distributed across tasks.
    """
    expiry_events = usage.select(
        "key_hash", add_seconds("requested_at", DAY).alias("requested_at")
    )
    # Expiry events have a null id, so they sort before calls with the same timestamp.
    ordering = Ordering.by_time(["key_hash"], *_CALL_ORDER)
    with_counts = with_running_aggregates(
        calls.unionByName(expiry_events, allowMissingColumns=True),
        ordering,
        call_no=RunningAggregate.sum(F.expr("int(response_id IS NOT NULL)")),
        n_expired=RunningAggregate.sum(F.expr("int(response_id IS NULL)")),
    )
    usage_counts = usage.groupBy("key_hash").agg(F.count("*").alias("n_used"))
    with_counts = lookup_join(
        with_counts.filter("response_id IS NOT NULL"),
        usage_counts,
        ["key_hash"],
        ["response_id"],
        "left",
    )
    slack = F.expr(f"greatest({quota:d} - zeroifnull(n_used) + n_expired, 0) - call_no")
    with_counts = materialize(with_counts.withColumn("slack", slack), "counted-calls")
    decisions = with_running_aggregates(
        with_counts, ordering, low=RunningAggregate.min(F.struct("slack", "call_no"))
    ).selectExpr(
        *calls.columns,
        "slack >= 0 OR low.call_no < call_no AS made",
        "int(slack - least(low.slack, 0)) AS remaining",
        "n_expired",
    )
    decisions = materialize(decisions, "judged-calls")

    # A key makes at most `quota` calls a day, which bounds the window partition size.
    n_prior_calls = (
        F.row_number().over(Window.partitionBy("key_hash").orderBy("requested_at")) - 1
    )
    next_expiry = usage.union(_get_quota_usage(decisions)).select(
        "key_hash",
        n_prior_calls.cast("bigint").alias("n_expired"),
        add_seconds("requested_at", DAY).alias("expiry"),
    )
    return lookup_join(
        decisions, next_expiry, ["key_hash", "n_expired"], ["response_id"], "left"
    ).selectExpr(
        *calls.columns, "made", "remaining", "IF(made, NULL, expiry) AS free_at"
    )


def _get_quota_usage(calls: DataFrame) -> DataFrame:
    return calls.filter("made AND key_hash IS NOT NULL").select(
        "key_hash", "requested_at"
    )
