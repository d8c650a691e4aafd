"""End-to-end pipeline that runs the producer and consumer concurrently, from the API to quote rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.producer.fetching import Publisher, make_idempotency_token
from tickloom.producer.polling import DEFAULT_POLLS, poll_feeds
from tickloom.schemas import QUOTE_SCHEMA, QUOTES_TOPIC
from tickloom.sinks.delivery import Sink, processing_time_trigger
from tickloom.sinks.parquet import AppendTable
from tickloom.sources.api import POLL_INTERVAL_SECONDS, QuoteApi, RecordedApi
from tickloom.sources.brokers import Broker, FolderBroker
from tickloom.sources.tables import read_table
from tickloom.streaming.consumer import consume_quotes
from tickloom.workspace import materialize, new_scratch_path

# Sent when a run ends. It has no quote fields, so consumers parse it as one all-null row.
CLOSING_MESSAGE = '{"test": "end of run"}'


def run_feeds(
    runs: DataFrame,
    api: QuoteApi,
    broker: Broker,
    sinks: Sequence[Sink],
    checkpoint_dir: str,
    *,
    topic: str = QUOTES_TOPIC,
    first_requests: DataFrame | None = None,
    polls: int = DEFAULT_POLLS,
    pause_seconds: float = POLL_INTERVAL_SECONDS,
    polls_per_batch: int = 1,
) -> None:
    """Fetch, poll and close every run on `topic`, while a consumer flattens that topic into `sinks`.

    `first_requests` are fetched before polling begins, and default to poll 0 of every run. The producer and
    consumer both checkpoint under `checkpoint_dir`, and the call blocks until the consumer has caught up.
    """
    topic_filter = F.col("topic") == topic
    runs = runs.filter(topic_filter)
    first_requests = (
        runs.withColumn("poll_no", F.lit(0))
        if first_requests is None
        else first_requests.filter(topic_filter)
    )
    closing_messages = runs.select(
        "topic",
        F.col("feed_name").alias("msg_key"),
        F.lit(CLOSING_MESSAGE).alias("msg_value"),
    )
    publisher = Publisher(runs.sparkSession, api, broker, f"{checkpoint_dir}/answers")

    first_responses = publisher.send(first_requests)
    consumer = consume_quotes(
        broker,
        f"{checkpoint_dir}/consumer",
        sinks,
        topic=topic,
        trigger=processing_time_trigger(),
    )
    try:
        poll_feeds(
            runs,
            publisher,
            f"{checkpoint_dir}/poller",
            polls,
            pause_seconds,
            polls_per_batch,
        )
        publisher.publish_once(
            closing_messages, make_idempotency_token(first_responses, "closing")
        )
        consumer.processAllAvailable()
    finally:
        consumer.stop()


def feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded runs of the quote topic's feeds through a broker and return the consumed quote rows."""
    scratch_dir = new_scratch_path(spark, "end-to-end")
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    requests = materialize(
        api.requests(read_table(spark, data_dir, "feeds").drop("api_key")), "requests"
    )
    quotes_sink = AppendTable(spark, f"{scratch_dir}/quotes", QUOTE_SCHEMA)
    run_feeds(
        requests.drop("poll_no").distinct(),
        api,
        FolderBroker(spark, f"{scratch_dir}/topics"),
        [quotes_sink],
        scratch_dir,
        first_requests=requests.filter(~F.col("poll_no").between(1, DEFAULT_POLLS)),
        pause_seconds=0,
        polls_per_batch=DEFAULT_POLLS,
    )
    return quotes_sink.read()
