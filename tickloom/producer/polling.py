"""Poll the feeds in a throttled stream that can be stopped and resumed from its checkpoint."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.folders import AtomicDirectory
from tickloom.functions.json_values import json_array_length
from tickloom.functions.times import DAY
from tickloom.producer.fetching import Publisher, read_published_requests, request_key
from tickloom.schemas import REQUEST_KEYS, RUN_KEYS
from tickloom.sinks.delivery import write_to_sinks, processing_time_trigger
from tickloom.sources.api import CALLS_PER_DAY, POLL_INTERVAL_SECONDS, RecordedApi
from tickloom.sources.brokers import FolderBroker
from tickloom.sources.tables import read_table
from tickloom.workspace import materialize, new_scratch_path

DEFAULT_POLLS = 10


def min_poll_interval(feeds: DataFrame, calls_per_day: int = CALLS_PER_DAY) -> float:
    """Return the minimum interval in seconds that keeps the most shared API key within quota, ignoring retries."""
    feeds_per_key = feeds.filter("api_key IS NOT NULL").groupBy("api_key").count()
    return DAY / calls_per_day * (feeds_per_key.agg(F.max("count")).first()[0] or 1)


def poll_feeds(
    runs: DataFrame,
    publisher: Publisher,
    checkpoint: str,
    polls: int = DEFAULT_POLLS,
    pause_seconds: float = POLL_INTERVAL_SECONDS,
    polls_per_batch: int = 1,
) -> None:
    """Poll each run (a feed with a `run_id`) `polls` times, publishing each batch and blocking until done.

    The stream reads a schedule of one small file per poll, so the trigger controls the rate and the
    checkpoint tracks completed polls. Calling this again resumes from the checkpoint, even with a
    higher `polls`. Replays need no throttling and can process several polls per batch.
    """
    spark = runs.sparkSession
    schedule_dir = AtomicDirectory(spark, f"{checkpoint}/schedule")
    schedule_dir.create()
    for poll_no in range(1, polls + 1):
        # Spark processes files in modification time order.
        schedule_dir.add_text(
            f"poll-{poll_no:09d}", str(poll_no), modified_ms=poll_no * 1000
        )

    next_poll_time = time.monotonic()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal next_poll_time
        poll_nos = sorted(int(row.value) for row in batch.take(polls_per_batch))
        # The explicit range filter lets the optimizer prune all other recorded polls.
        requests = runs.withColumn("poll_no", F.explode(F.lit(poll_nos))).filter(
            F.col("poll_no").between(poll_nos[0], poll_nos[-1])
        )
        # The trigger aligns to wall-clock multiples of the interval, so without this sleep the first one would be short.
        time.sleep(max(0, next_poll_time - time.monotonic()))
        next_poll_time = time.monotonic() + pause_seconds
        publisher.send(requests, batch_no=poll_nos[0])

    schedule_stream = spark.readStream.option(
        "maxFilesPerTrigger", polls_per_batch
    ).text(schedule_dir.path)
    query = write_to_sinks(
        schedule_stream,
        [process_batch],
        checkpoint,
        processing_time_trigger(pause_seconds),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def build_poll_report(response_log: DataFrame, published: DataFrame) -> DataFrame:
    """Count the published, failed and unrecorded polls and the published quotes for each run."""
    failure_counts = response_log.groupBy(*RUN_KEYS, "topic").agg(
        F.expr("int(count_if(outcome NOT IN ('published', 'unrecorded'))) AS failed"),
        F.expr("int(count_if(outcome = 'unrecorded')) AS unrecorded"),
    )
    published_stats = published.groupBy(*RUN_KEYS).agg(
        F.expr("int(count(*)) AS published"),
        F.sum(json_array_length("payload")).alias("n_elements"),
        F.max("poll_no").alias("last_poll"),
    )
    report = failure_counts.join(published_stats, list(RUN_KEYS), "left").fillna(
        0, ["published", "n_elements"]
    )
    return report.select(
        *RUN_KEYS,
        "topic",
        "published",
        "failed",
        "unrecorded",
        "n_elements",
        "last_poll",
    )


def poll_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each recorded run ten times, restarting the stream halfway, and return the poll report."""
    scratch_dir = new_scratch_path(spark, "polls")
    api = RecordedApi(read_table(spark, data_dir, "api_responses"), stored_by_poll=True)
    runs = materialize(
        api.runs(read_table(spark, data_dir, "feeds").drop("api_key")), "runs"
    )
    broker = FolderBroker(spark, f"{scratch_dir}/topics")
    publisher = Publisher(
        spark, api, broker, f"{scratch_dir}/answers", key=request_key(), order=()
    )
    for polls in (DEFAULT_POLLS // 2, DEFAULT_POLLS):
        poll_feeds(runs, publisher, f"{scratch_dir}/checkpoint", polls, pause_seconds=0)
    return build_poll_report(publisher.log.read(), read_published_requests(broker))


def polled_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each recorded run and return the response log: one row per poll with its response and outcome."""
    scratch_dir = new_scratch_path(spark, "polls")
    api = RecordedApi(read_table(spark, data_dir, "api_responses"))
    publisher = Publisher(
        spark,
        api,
        FolderBroker(spark, f"{scratch_dir}/topics"),
        f"{scratch_dir}/answers",
    )
    runs = api.runs(read_table(spark, data_dir, "feeds"))
    poll_feeds(
        runs,
        publisher,
        f"{scratch_dir}/checkpoint",
        pause_seconds=0,
        polls_per_batch=DEFAULT_POLLS,
    )
    return publisher.log.read().select(
        *REQUEST_KEYS, "url", "outcome", "status", "body"
    )
