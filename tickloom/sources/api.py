"""The producer's quote API interface, and implementations that replay recorded responses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.picking import first_per_group, top_n_per_group
from tickloom.schemas import REQUEST_KEYS, RUN_KEYS
from tickloom.sources.http import RETRYABLE_STATUSES
from tickloom.workspace import materialize, prevent_broadcast

# The default poll interval and the 24-hour quota per API key.
POLL_INTERVAL_SECONDS = 5
CALLS_PER_DAY = 250

_ATTEMPT_ORDER = ("attempt", "response_id")


class QuoteApi(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, including failures, with `api_key` dropped.

        Adds `tries`, plus the `requested_at`, `status` and `body` of the last attempt.
        """


@dataclass
class RecordedCalls:
    """Looks up each request's recorded response by `response_id`."""

    responses: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        responses = self.responses.selectExpr(
            "response_id", "1 AS tries", "requested_at", "status", "body"
        )
        return (
            requests.drop("api_key")
            .join(prevent_broadcast(responses), "response_id", "left")
            .fillna({"tries": 0})
        )


@dataclass
class RecordedApi:
    """Replays recorded responses by (`feed_id`, `run_id`, `poll_no`), using one recorded call per attempt.

    If `max_tries` is set, attempts follow the live client's retry policy. Otherwise all recorded attempts
    count and the last one is returned. A request that was never recorded has `tries` set to 0.
    `stored_by_poll` materializes the responses once, partitioned by poll, so each poll reads only its partition.
    """

    responses: DataFrame
    max_tries: int | None = None
    stored_by_poll: bool = False

    def fetch(self, requests: DataFrame) -> DataFrame:
        return (
            requests.drop("api_key")
            .join(self._answers, list(REQUEST_KEYS), "left")
            .fillna({"tries": 0})
        )

    def requests(self, feeds: DataFrame) -> DataFrame:
        """Return the distinct recorded requests joined to the given feeds."""
        return self.responses.select(*REQUEST_KEYS).distinct().join(feeds, "feed_id")

    def runs(self, feeds: DataFrame) -> DataFrame:
        """Return the distinct recorded runs joined to the given feeds."""
        return self.responses.select(*RUN_KEYS).distinct().join(feeds, "feed_id")

    @cached_property
    def _answers(self) -> DataFrame:
        final_responses = (
            self._as_recorded()
            if self.max_tries is None
            else self._retried(self.max_tries)
        )
        if self.stored_by_poll:
            final_responses = materialize(
                final_responses, "recorded-answers", partition_by=["poll_no"]
            )
        return prevent_broadcast(final_responses)

    def _as_recorded(self) -> DataFrame:
        last_attempt = F.max_by(
            F.struct("requested_at", "status", "body"), F.struct(*_ATTEMPT_ORDER)
        )
        final_responses = self.responses.groupBy(*REQUEST_KEYS).agg(
            F.expr("int(count(*)) AS tries"), last_attempt.alias("answer")
        )
        return final_responses.select(*REQUEST_KEYS, "tries", "answer.*")

    def _retried(self, max_tries: int) -> DataFrame:
        attempts = top_n_per_group(
            self.responses, REQUEST_KEYS, _ATTEMPT_ORDER, max_tries
        ).withColumnRenamed("place", "tries")
        is_terminal = F.coalesce(
            ~F.col("status").isin(*RETRYABLE_STATUSES), F.lit(False)
        )
        # Use the first non-retryable attempt, falling back to the last attempt if there is none.
        priority = F.when(is_terminal, F.col("tries")).otherwise(
            2 * max_tries + 1 - F.col("tries")
        )
        final_responses = first_per_group(
            attempts.withColumn("preference", priority), REQUEST_KEYS, ["preference"]
        )
        return final_responses.select(
            *REQUEST_KEYS, "tries", "requested_at", "status", "body"
        )
