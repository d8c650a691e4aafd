"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import discover_reports
from tickloom.plans.api.answers import format_responses, write_inferred_table
from tickloom.plans.archive import quality, upkeep
from tickloom.plans.archive.daily_bars import DailyBarsTable
from tickloom.plans.topics.reading import describe_messages
from tickloom.producer.end_to_end import run_feeds
from tickloom.producer.fetching import Publisher
from tickloom.producer.lines import publish_lines
from tickloom.producer.polling import DEFAULT_POLLS, poll_feeds, min_poll_interval
from tickloom.producer.quota import CALL_SCHEMA, RateLimitedFetcher
from tickloom.producer.replay import replay_archive
from tickloom.schemas import OTC_TOPIC, QUOTES_TOPIC, TABLE_SCHEMAS
from tickloom.session import KAFKA_CONNECTOR, build_session
from tickloom.sinks.console import DEFAULT_MAX_ROWS, ConsoleSink
from tickloom.sinks.database import DatabaseTable
from tickloom.sinks.delivery import AVAILABLE_NOW, processing_time_trigger
from tickloom.sinks.parquet import AppendTable
from tickloom.sources.api import (
    CALLS_PER_DAY,
    POLL_INTERVAL_SECONDS,
    QuoteApi,
    RecordedApi,
    RecordedCalls,
)
from tickloom.sources.brokers import KAFKA_SCHEME, Broker, open_broker
from tickloom.sources.http import HttpApi
from tickloom.sources.offsets import get_committed_offsets
from tickloom.sources.tables import read_with_schema, read_parquet_stream
from tickloom.streaming import (
    changes,
    cleaning,
    dashboards,
    matching,
    monitoring,
    providers,
    windows,
)
from tickloom.streaming.consumer import (
    ORIGIN,
    TRACED_QUOTE,
    archive_quotes,
    consume_quotes,
)
from tickloom.streaming.following import LineFileSink, follow_messages, print_lines
from tickloom.streaming.forwarding import rekey_by_symbol
from tickloom.streaming.jobs import StreamJob
from tickloom.streaming.layers import LayeredTables, RawMessages
from tickloom.workspace import materialize, new_scratch_path, short_lived_tables

LIVE_TABLES = {
    "latest": dashboards.LatestQuotes,
    "lists": dashboards.CurrentLists,
    "movers": dashboards.TopMovers,
    "merged": providers.MergedQuotes,
    "bars": windows.PriceBars,
    "sliding-stats": windows.SlidingPriceStats,
    "sessions": windows.SymbolSessions,
    "changes": changes.PriceChanges,
    "partner-check": matching.PartnerPriceCheck,
    "quarantine": cleaning.MessageQuarantine,
    "deduplicated": cleaning.MessageDeduplicator,
    "throughput": monitoring.TopicThroughput,
    "heavy-symbols": monitoring.HeavyHitterSymbols,
}

Option = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def option(*flags: str, **settings) -> Option:
    return lambda parser: parser.add_argument(*flags, **settings)


def command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def combine_options(*options: Option) -> Option:
    return lambda parser: [add_option(parser) for add_option in options]


_REPEATABLE_SETTING_KWARGS = {"type": setting, "action": "append", "default": []}
BROKER_OPTIONS = combine_options(
    option(
        "--broker", required=True, help="kafka://host:port, or a folder of messages"
    ),
    option(
        "--batch-size",
        type=int,
        metavar="N",
        help="the most Kafka messages, or files of a folder, in one batch",
    ),
    option(
        "--connector",
        default=KAFKA_CONNECTOR,
        metavar="PACKAGE",
        help="Kafka connector to load; '' if installed",
    ),
    option(
        "--option",
        **_REPEATABLE_SETTING_KWARGS,
        metavar="NAME=VALUE",
        help="for the connector, as in kafka.security.protocol=SSL",
    ),
    option(
        "--partitions",
        **_REPEATABLE_SETTING_KWARGS,
        metavar="TOPIC=N",
        help="a Kafka topic's partitions, to seek to positions",
    ),
)
TARGET_OPTION = option("--target", required=True, help="the broker to publish to")
TOPIC_OPTION = option("--topic", default=QUOTES_TOPIC)
START_OPTION = option(
    "--start",
    choices=["earliest", "latest"],
    default="earliest",
    help="where the first run begins",
)
CHECKPOINT_OPTION = option(
    "--checkpoint", required=True, help="folder for progress; use it again to resume"
)
FOLLOW_OPTION = option(
    "--follow",
    dest="trigger",
    metavar="SECONDS",
    nargs="?",
    type=lambda seconds: processing_time_trigger(float(seconds)),
    const=processing_time_trigger(),
    default=AVAILABLE_NOW,
    help="run until stopped instead of ending with the backlog",
)
OUT_OPTION = option("--out", required=True, help="folder for the job's tables")
SAVE_OPTION = option(
    "--save",
    metavar="PATH",
    help="write all rows as Parquet instead of showing the first",
)
FEEDS_OPTION = option("--feeds", required=True, help="the feeds table")
HISTORY_OPTION = option("--history", required=True, help="the quote_history table")
ARCHIVE_OPTION = option(
    "--archive", required=True, help="the archive folder, partitioned by quote date"
)
RECORDING_OPTION = option(
    "--recording",
    help="an api_responses table to answer from, instead of using the network",
)
RESPONSE_SOURCE_OPTIONS = (
    option("urls", nargs="*", metavar="URL"),
    RECORDING_OPTION,
    option(
        "--key-from",
        metavar="VARIABLE",
        help="the environment variable that holds the API key for the URLs",
    ),
)
PRODUCER_OPTIONS = (
    FEEDS_OPTION,
    BROKER_OPTIONS,
    option(
        "--work",
        required=True,
        help="folder for this run's answers and progress; use it again to resume",
    ),
    RECORDING_OPTION,
    option("--run-id", type=int, default=1),
)
POLLING_OPTIONS = (
    option("--polls", type=int, default=DEFAULT_POLLS),
    option(
        "--pause",
        type=float,
        help=f"seconds between polls (default: {POLL_INTERVAL_SECONDS}, or 0 for a recording)",
    ),
    option(
        "--within-quota",
        action="store_true",
        help="pause long enough to keep every key within its daily calls",
    ),
)


@command(
    "report",
    option("name", choices=discover_reports(), metavar="NAME"),
    option("--data", required=True),
    SAVE_OPTION,
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report over a directory of tables."""
    return discover_reports()[args.name](spark, args.data)


@command("fetch", *PRODUCER_OPTIONS)
def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch every feed once, publish the valid responses, and list the failures."""
    api, runs = _create_api_and_runs(spark, args)
    publisher = Publisher(
        spark, api, _open_broker_from_args(spark, args), f"{args.work}/answers"
    )
    responses = publisher.send(runs.withColumn("poll_no", F.lit(0)))
    return responses.filter("outcome != 'published'").select(
        "feed_id", "run_id", "url", "tries", "status", "outcome"
    )


@command("show", *RESPONSE_SOURCE_OPTIONS)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Show each fetched or recorded response as a separate table, or explain why it cannot be converted."""
    for response in format_responses(_answers(spark, args)):
        print(response)


@command("infer", *RESPONSE_SOURCE_OPTIONS, SAVE_OPTION)
def _infer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine all fetched or recorded responses into one table and describe its inferred schema."""
    path = new_scratch_path(spark, "inferred")
    ConsoleSink(max_rows=None).show(write_inferred_table(_answers(spark, args), path))
    return spark.read.parquet(path)


@command(
    "guarded-fetch",
    option(
        "--calls",
        required=True,
        help="folder where intended calls arrive: response_id, feed_id, requested_at",
    ),
    option(
        "--allowance",
        type=int,
        default=CALLS_PER_DAY,
        help="calls per API key in any 24 hours",
    ),
    *(FEEDS_OPTION, RECORDING_OPTION, OUT_OPTION, FOLLOW_OPTION),
)
def _guarded_fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Send pending requests within each API key's quota, and store the responses and throttled requests."""
    api = (
        RecordedCalls(read_with_schema(spark, args.recording, "api_responses"))
        if args.recording
        else HttpApi(max_tries=1)
    )
    job = RateLimitedFetcher(
        spark,
        args.out,
        read_with_schema(spark, args.feeds, "feeds"),
        api,
        args.allowance,
    )
    return job.run(read_parquet_stream(spark, args.calls, CALL_SCHEMA), args.trigger)


@command("poll", *PRODUCER_OPTIONS, *POLLING_OPTIONS)
def _poll(spark: SparkSession, args: Namespace) -> DataFrame:
    """Poll every feed at a fixed interval and publish each snapshot."""
    api, runs = _create_api_and_runs(spark, args)
    publisher = Publisher(
        spark, api, _open_broker_from_args(spark, args), f"{args.work}/answers"
    )
    poll_feeds(
        runs,
        publisher,
        f"{args.work}/poller",
        args.polls,
        _get_poll_interval(runs, args),
    )
    return publisher.log.read().groupBy("topic", "outcome").count()


@command("run", *PRODUCER_OPTIONS, *POLLING_OPTIONS, TOPIC_OPTION)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Fetch, poll and publish feeds while a consumer prints incoming quotes."""
    api, runs = _create_api_and_runs(spark, args)
    broker = _open_broker_from_args(spark, args)
    poll_interval = _get_poll_interval(runs, args)
    sinks = [ConsoleSink(args.rows)]
    run_feeds(
        runs,
        api,
        broker,
        sinks,
        args.work,
        topic=args.topic,
        polls=args.polls,
        pause_seconds=poll_interval,
    )


@command("publish-lines", option("folder"), BROKER_OPTIONS, TOPIC_OPTION)
def _publish_lines(spark: SparkSession, args: Namespace) -> None:
    """Publish each line of the text files in a directory as a raw message."""
    publish_lines(spark, args.folder, _open_broker_from_args(spark, args), args.topic)


@command("replay", HISTORY_OPTION, BROKER_OPTIONS, TOPIC_OPTION)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Republish archived quotes, one message per snapshot."""
    replay_archive(
        read_with_schema(spark, args.history, "quote_history"),
        _open_broker_from_args(spark, args),
        args.topic,
    )


@command(
    "consume",
    BROKER_OPTIONS,
    TOPIC_OPTION,
    START_OPTION,
    CHECKPOINT_OPTION,
    FOLLOW_OPTION,
    option(
        "--take-over",
        nargs=2,
        metavar=("GROUP", "COMMITS"),
        help="start at a group's offsets in a commits table",
    ),
    option("--parquet", metavar="PATH", help="also append every quote to this folder"),
    option(
        "--database",
        nargs=2,
        metavar=("JDBC_URL", "TABLE"),
        help="also write every quote to this table",
    ),
    option(
        "--dashboard",
        metavar="PATH",
        help="also keep each symbol's latest quote in this folder",
    ),
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Flatten a topic's snapshots into quotes, print them, and write them to any additional sinks."""
    storage_sinks = []
    if args.parquet:
        storage_sinks.append(AppendTable(spark, args.parquet, TRACED_QUOTE))
    if args.database:
        storage_sinks.append(DatabaseTable(spark, *args.database))
    if args.dashboard:
        storage_sinks.append(dashboards.LatestQuotes(spark, args.dashboard).write)
    starting_offsets = args.start
    if args.take_over:
        consumer_group, commits_path = args.take_over
        starting_offsets = get_committed_offsets(
            read_with_schema(spark, commits_path, "offset_commits"), consumer_group
        )
    consume_quotes(
        _open_broker_from_args(spark, args),
        args.checkpoint,
        [*storage_sinks, ConsoleSink(args.rows)],
        topic=args.topic,
        start=starting_offsets,
        keep=ORIGIN if storage_sinks else (),
        trigger=args.trigger,
    ).awaitTermination()


@command(
    "store",
    BROKER_OPTIONS,
    TOPIC_OPTION,
    START_OPTION,
    OUT_OPTION,
    CHECKPOINT_OPTION,
    FOLLOW_OPTION,
)
def _store(spark: SparkSession, args: Namespace) -> None:
    """Append every quote exactly once to a Parquet table partitioned by date."""
    broker = _open_broker_from_args(spark, args)
    query = archive_quotes(
        broker,
        args.out,
        args.checkpoint,
        topic=args.topic,
        start=args.start,
        trigger=args.trigger,
    )
    query.awaitTermination()


@command(
    "maintain",
    option("table", choices=LIVE_TABLES),
    BROKER_OPTIONS,
    OUT_OPTION,
    FOLLOW_OPTION,
    option(
        "--shard-hours",
        type=int,
        default=StreamJob.shard_hours,
        help="shard length of tables cut by time",
    ),
    option(
        "--buckets",
        type=int,
        default=StreamJob.buckets,
        help="shard count of tables cut by key",
    ),
)
def _maintain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a live table from its source topics."""
    job = LIVE_TABLES[args.table](
        spark, args.out, shard_hours=args.shard_hours, buckets=args.buckets
    )
    return job.run(
        _open_broker_from_args(spark, args).subscribe(*job.topics), args.trigger
    )


@command(
    "layers",
    BROKER_OPTIONS,
    OUT_OPTION,
    FOLLOW_OPTION,
    option("--rebuild", action="store_true", help="first rebuild clean and daily"),
)
def _layers(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Stream all providers' topics through raw, clean and daily tables."""
    tables = LayeredTables(spark, args.out)
    messages = _open_broker_from_args(spark, args).subscribe(*RawMessages.topics)
    if args.rebuild:
        tables.rebuild()
    if args.trigger == AVAILABLE_NOW:
        return tables.run(messages)
    tables.start(messages, args.trigger)
    spark.streams.awaitAnyTermination()


@command(
    "enrich",
    option("--listings", required=True, help="the symbol_listings table"),
    BROKER_OPTIONS,
    OUT_OPTION,
    FOLLOW_OPTION,
)
def _enrich(spark: SparkSession, args: Namespace) -> DataFrame:
    """Enrich each live quote with the venue and sector as of its timestamp, and store the result."""
    job = matching.EnrichedQuotes(
        spark, args.out, read_with_schema(spark, args.listings, "symbol_listings")
    )
    return job.run(
        _open_broker_from_args(spark, args).subscribe(*job.topics), args.trigger
    )


@command(
    "alerts",
    option("--rules", required=True, help="the alert_rules table"),
    HISTORY_OPTION,
    OUT_OPTION,
    FOLLOW_OPTION,
)
def _alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Raise one alert per rule as files of archived quotes arrive."""
    job = matching.PriceAlerts(
        spark, args.out, read_with_schema(spark, args.rules, "alert_rules")
    )
    return job.run(
        read_parquet_stream(spark, args.history, TABLE_SCHEMAS["quote_history"]),
        args.trigger,
    )


@command(
    "mirror",
    option("topics", nargs="*", help="default: all"),
    BROKER_OPTIONS,
    TARGET_OPTION,
    CHECKPOINT_OPTION,
    FOLLOW_OPTION,
)
def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Mirror topics to a second broker, preserving message order."""
    messages = _open_broker_from_args(spark, args).subscribe(*args.topics)
    target = _open_broker_from_args(spark, args, args.target)
    target.publish_stream(
        messages, args.checkpoint, trigger=args.trigger
    ).awaitTermination()


@command("rekey", BROKER_OPTIONS, TARGET_OPTION, CHECKPOINT_OPTION, FOLLOW_OPTION)
def _rekey(spark: SparkSession, args: Namespace) -> None:
    """Publish each quote as a separate message, keyed by symbol."""
    snapshots = _open_broker_from_args(spark, args).subscribe(QUOTES_TOPIC)
    target = _open_broker_from_args(spark, args, args.target)
    rekey_by_symbol(
        snapshots, target, args.checkpoint, trigger=args.trigger
    ).awaitTermination()


@command(
    "inspect",
    option("topics", nargs="*", help="default: all"),
    BROKER_OPTIONS,
    option("--from", dest="start", type=utc_time, metavar="TIME"),
    option("--until", dest="end", type=utc_time, metavar="TIME"),
    option(
        "--strict", action="store_true", help="fail on a message that cannot be decoded"
    ),
    option(
        "--lines",
        metavar="PATH",
        help="when following, print to text files here, and resume from them",
    ),
    FOLLOW_OPTION,
    SAVE_OPTION,
)
def _inspect(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Show full messages up to the topics' latest offsets, or tail new messages from those offsets."""
    broker = _open_broker_from_args(spark, args)
    if args.trigger == AVAILABLE_NOW:
        return describe_messages(
            broker.scan(*args.topics, start=args.start, end=args.end), args.strict
        )
    if args.start or args.end or args.save:
        raise SystemExit(
            "--follow starts at the topics' current end, and takes no --from, --until or --save."
        )
    sink = LineFileSink(spark, args.lines) if args.lines else print_lines
    checkpoint = (
        f"{args.lines}/_checkpoint"
        if args.lines
        else new_scratch_path(spark, "follower")
    )
    query = follow_messages(
        broker,
        checkpoint,
        *args.topics,
        sink=sink,
        strict=args.strict,
        trigger=args.trigger,
    )
    query.awaitTermination()


@command("compact", HISTORY_OPTION, ARCHIVE_OPTION)
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact appended quotes into date partitions, dropping duplicates caused by replays."""
    history = read_with_schema(spark, args.history, "quote_history")
    upkeep.compact(history, args.archive)
    return upkeep.build_compaction_report(history, args.archive)


@command("backfill", BROKER_OPTIONS, FEEDS_OPTION, ARCHIVE_OPTION, SAVE_OPTION)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the quotes that the topics still retain into a compacted archive."""
    messages = _open_broker_from_args(spark, args).scan(QUOTES_TOPIC, OTC_TOPIC)
    return upkeep.backfill(
        upkeep.messages_to_archive_rows(
            messages, read_with_schema(spark, args.feeds, "feeds")
        ),
        args.archive,
    )


@command("validate", HISTORY_OPTION, OUT_OPTION)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split archived quotes into valid and invalid records."""
    return (
        quality.validate(
            read_with_schema(spark, args.history, "quote_history"), args.out
        )
        .groupBy("fault")
        .count()
    )


@command(
    "daily-bars",
    HISTORY_OPTION,
    OUT_OPTION,
    option("--before", type=date.fromisoformat, help="default: today in UTC"),
)
def _daily_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate each completed week of stored quotes into the daily bars table."""
    bars = DailyBarsTable(spark, args.out)
    bars.catch_up(
        read_with_schema(spark, args.history, "quote_history"),
        args.before or datetime.now(UTC).date(),
    )
    return bars.read()


def _open_broker_from_args(
    spark: SparkSession, args: Namespace, address: str | None = None
) -> Broker:
    partition_counts = {topic: int(count) for topic, count in args.partitions}
    return open_broker(
        spark,
        address or args.broker,
        dict(args.option),
        partition_counts,
        args.batch_size,
    )


def _answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load recorded responses, or fetch the URLs and number their responses from 0.

    Fetched URLs are dropped from the result because they may contain API keys.
    """
    if bool(args.urls) == bool(args.recording):
        raise SystemExit("Give either URLs or --recording.")
    if args.recording:
        return read_with_schema(spark, args.recording, "api_responses")
    api_key = os.environ[args.key_from] if args.key_from else None
    requests = [
        (response_id, url, api_key) for response_id, url in enumerate(args.urls)
    ]
    responses = HttpApi().fetch(
        spark.createDataFrame(
            requests, "response_id BIGINT, url STRING, api_key STRING"
        )
    )
    return materialize(responses.drop("url"), "answers")


def _create_api_and_runs(
    spark: SparkSession, args: Namespace
) -> tuple[QuoteApi, DataFrame]:
    feeds = read_with_schema(spark, args.feeds, "feeds")
    if args.recording is None:
        return HttpApi(), feeds.withColumn("run_id", F.lit(args.run_id))
    api = RecordedApi(read_with_schema(spark, args.recording, "api_responses"))
    return api, api.runs(feeds)


def _get_poll_interval(runs: DataFrame, args: Namespace) -> float:
    default = POLL_INTERVAL_SECONDS if args.recording is None else 0
    return max(
        default if args.pause is None else args.pause,
        min_poll_interval(runs) if args.within_quota else 0,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom",
        description="Fetch, publish, consume and analyse JSON quote feeds.",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of on a cluster",
    )
    parser.add_argument(
        "--rows",
        type=lambda value: None if value == "all" else int(value),
        default=DEFAULT_MAX_ROWS,
        metavar="N",
        help="how many rows of each result or batch to print, or 'all'",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the reports.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for add_option in options:
            add_option(subparser)
    return parser


def build_session_config(args: Namespace) -> dict[str, str]:
    """Return the Spark config that loads the Kafka connector, if the command needs it."""
    uses_kafka = any(
        getattr(args, name, "").startswith(KAFKA_SCHEME)
        for name in ("broker", "target")
    )
    return (
        {"spark.jars.packages": args.connector} if uses_kafka and args.connector else {}
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, report in sorted(discover_reports().items()):
            print(f"{name:28}{inspect.getdoc(report).splitlines()[0]}")
        return
    handler, _ = _COMMANDS[args.command]
    spark = spark or build_session(
        f"tickloom {args.command}", args.local, build_session_config(args)
    )
    with short_lived_tables(spark):
        result = handler(spark, args)
        if getattr(args, "save", None):
            result.write.parquet(args.save)
        elif result is not None:
            ConsoleSink(args.rows, max_width=80).show(result)
