"""Fetch snapshots from the quote API and publish the valid responses as messages."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json_values import is_json, json_array_length, json_kind
from tickloom.functions.values import as_column, decode_utf8
from tickloom.schemas import REQUEST_KEYS
from tickloom.sinks.parquet import AppendTable
from tickloom.sources.api import QuoteApi, RecordedApi
from tickloom.sources.brokers import Broker, FolderBroker
from tickloom.sources.http import MAX_ATTEMPTS, OK
from tickloom.sources.tables import read_table
from tickloom.workspace import prevent_broadcast, new_scratch_path

RESPONSE_LOG_SCHEMA = (
    "feed_id BIGINT, run_id BIGINT, poll_no INT, feed_name STRING, topic STRING, url STRING, "
    "requested_at TIMESTAMP, tries INT, status INT, body STRING, outcome STRING"
)


class Publisher:
    """Sends requests to `api`, logs every response under `log_path`, and publishes the valid ones.

    A request is a row of the feeds table with a `run_id` and a `poll_no`. Live calls consume quota and
    are not reproducible, so responses are persisted first and published from the log.
    Messages are keyed by `key`, timestamped with the request time, and contain the unmodified body.
    Messages with the same key are sorted by `order`, which can be empty if keys are unique.
    """

    def __init__(
        self,
        spark: SparkSession,
        api: QuoteApi,
        broker: Broker,
        log_path: str,
        key: Column | str = "feed_name",
        order: Sequence[str] = ("msg_timestamp", *REQUEST_KEYS),
    ):
        self.api = api
        self.broker = broker
        self.key = key
        self.order = order
        self.log = AppendTable(spark, log_path, RESPONSE_LOG_SCHEMA)

    def send(self, requests: DataFrame, batch_no: int = 0) -> DataFrame:
        """Fetch and publish a batch of requests and return its log rows. Logged batches are not fetched again.

        `outcome` is `published`, `bad_body` (status 200, but not exactly one JSON value), `http_error`,
        `timeout`, or `unrecorded` (the request is missing from the recording being replayed).
        """
        outcome = (
            F.when(F.col("tries") == 0, "unrecorded")
            .when(F.isnull("status"), "timeout")
            .when(F.col("status") != OK, "http_error")
            .when(is_json("body"), "published")
            .otherwise("bad_body")
        )
        self.log.append(
            self.api.fetch(requests).withColumn("outcome", outcome), batch_no
        )
        responses = self.log.read(batch_no)
        valid_responses = responses.filter("outcome = 'published'").withColumn(
            "msg_key", as_column(self.key)
        )
        messages = valid_responses.withColumnsRenamed(
            {"body": "msg_value", "requested_at": "msg_timestamp"}
        )
        self.publish_once(
            messages, make_idempotency_token(responses, str(batch_no)), self.order
        )
        return responses

    def publish_once(
        self, messages: DataFrame, token: str, order: Sequence[str] = ()
    ) -> None:
        """Publish unless the log has a commit marker for `token`, since not every broker deduplicates."""
        if not self.log.folder.holds(f"_published-{token}"):
            self.broker.publish(messages, token=token, order=order)
            self.log.folder.add_text(f"_published-{token}", "")


def make_idempotency_token(responses: DataFrame, step: str) -> str:
    """Build a token from `step` and the unique names of its response log files, so a resumed run can skip it."""
    file_names = sorted(path.rpartition("/")[2] for path in responses.inputFiles())
    return f"{hashlib.sha256(' '.join(file_names).encode()).hexdigest()[:32]}-{step}"


def request_key() -> Column:
    """Return a message key that identifies the request, so consumers can deduplicate redelivered polls."""
    return F.concat_ws("/", *REQUEST_KEYS)


def read_published_requests(broker: Broker) -> DataFrame:
    """Read messages keyed by `request_key` and return the request key columns and decoded `payload`."""
    key_parts = F.split(decode_utf8("msg_key"), "/")
    key_types = ("bigint", "bigint", "int")
    key_columns = (
        key_parts[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(zip(REQUEST_KEYS, key_types))
    )
    return broker.scan().select(*key_columns, decode_utf8("msg_value").alias("payload"))


def http_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final response to each recorded request under the client's retry policy, including failures."""
    api = RecordedApi(
        read_table(spark, data_dir, "api_responses"), max_tries=MAX_ATTEMPTS
    )
    responses = api.fetch(api.requests(read_table(spark, data_dir, "feeds")))
    return responses.select(*REQUEST_KEYS, "url", "tries", "status", "body")


def fetch_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and publish every recorded request, and return each outcome with its published message, if any."""
    scratch_dir = new_scratch_path(spark, "fetch")
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    broker = FolderBroker(spark, f"{scratch_dir}/topics")
    publisher = Publisher(
        spark, api, broker, f"{scratch_dir}/answers", key=request_key(), order=()
    )
    outcomes = publisher.send(api.requests(read_table(spark, data_dir, "feeds")))
    kind = json_kind("payload")
    return outcomes.join(
        prevent_broadcast(read_published_requests(broker)), list(REQUEST_KEYS), "left"
    ).select(
        *REQUEST_KEYS,
        "topic",
        "outcome",
        F.when(kind.isin("array", "object"), kind)
        .when(kind.isNotNull(), "scalar")
        .alias("json_kind"),
        json_array_length("payload").alias("n_elements"),
        "payload",
    )
