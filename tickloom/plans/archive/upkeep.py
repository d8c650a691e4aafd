"""Compaction and backfill of the archive, a Parquet dataset partitioned by quote date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.functions.values import sum_valid_prices
from tickloom.operators.lookups import lookup_join
from tickloom.operators.picking import last_per
from tickloom.operators.records import parse_message_quotes
from tickloom.plans.history import with_quote_date
from tickloom.schemas import (
    ARCHIVE_FIELDS,
    ARCHIVE_KEYS,
    MESSAGE_ID_COLUMNS,
    OTC_TOPIC,
    QUOTES_TOPIC,
    SNAPSHOT_KEYS,
    TABLE_SCHEMAS,
)
from tickloom.sinks.parquet import overwrite_partitions
from tickloom.sources.brokers import open_stored_broker
from tickloom.sources.tables import read_history, read_table
from tickloom.workspace import materialize, new_scratch_path, estimate_num_partitions


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{TABLE_SCHEMAS['quote_history']}, quote_date DATE"
    ).parquet(path)


def compact(history: DataFrame, path: str) -> None:
    """Deduplicate `history` and overwrite the matching date partitions of the archive at `path`."""
    # Duplicates fall in the same range partition, so deduplication needs no extra shuffle.
    _overwrite_date_partitions(
        _repartition_by_snapshot_range(with_quote_date(history)).dropDuplicates(
            ["quote_date", *ARCHIVE_KEYS]
        ),
        path,
    )


def build_compaction_report(history: DataFrame, path: str) -> DataFrame:
    """Report input row counts and statistics of the compacted archive at `path` for each date."""
    input_counts = (
        with_quote_date(history)
        .groupBy("quote_date")
        .agg(F.count("*").alias("rows_in"))
    )
    output_stats = (
        read_archive(history.sparkSession, path)
        .groupBy("quote_date")
        .agg(
            F.count("*").alias("rows_out"),
            F.count_distinct(*SNAPSHOT_KEYS).alias("n_snapshots"),
            F.count_distinct("symbol").alias("n_symbols"),
            F.count_if(utc_date("stored_at") > F.col("quote_date")).alias("late_rows"),
            F.min("snapshot_ts").alias("first_ts"),
            F.max("snapshot_ts").alias("last_ts"),
            F.expr("int(count_if(_metadata.row_index = 0)) AS n_files"),
        )
    )
    return input_counts.join(output_stats, "quote_date")


def messages_to_archive_rows(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Parse messages from known feeds into archive rows, keeping the last message per snapshot."""
    feed_keys = feeds.select(
        "feed_id", F.col("feed_name").cast("binary").alias("msg_key")
    )
    matched = lookup_join(messages, feed_keys, ["msg_key"], salt=MESSAGE_ID_COLUMNS)
    snapshots = last_per(matched, ["feed_id", "msg_timestamp"], MESSAGE_ID_COLUMNS)
    quotes = parse_message_quotes(
        snapshots.withColumnRenamed("msg_timestamp", "snapshot_ts"), ARCHIVE_KEYS
    )
    return quotes.withColumnRenamed("changesPercentage", "changes_percentage")


def backfill(quotes: DataFrame, path: str) -> DataFrame:
    """Upsert `quotes` into the archive at `path` and return merge statistics per feed and date.

    The merge reads only the date partitions present in `quotes` and rewrites only those that changed.
    """
    spark = quotes.sparkSession
    source = materialize(with_quote_date(quotes), "backfill-source")
    target = _filter_to_matching_dates(source, read_archive(spark, path))
    merge_keys = ["quote_date", *ARCHIVE_KEYS]
    fields = F.struct(*ARCHIVE_FIELDS)
    action_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NOT NULL AND new IS DISTINCT FROM old THEN 'update' END"
    merged = materialize(
        target.select(*merge_keys, "stored_at", fields.alias("old"))
        .join(source.select(*merge_keys, fields.alias("new")), merge_keys, "full")
        .withColumns({"action": F.expr(action_expr), "quote": F.coalesce("new", "old")})
        .selectExpr(
            *merge_keys,
            "quote.*",
            "IF(action IS NULL, stored_at, current_timestamp()) AS stored_at",
            "action",
        ),
        "backfill-merged",
    )
    changes = merged.filter("action IS NOT NULL")
    _overwrite_date_partitions(
        _repartition_by_snapshot_range(
            _filter_to_matching_dates(changes, merged).drop("action")
        ),
        path,
    )

    report_keys = ["feed_id", "quote_date"]
    action_counts = changes.groupBy(*report_keys).agg(
        F.expr("count_if(action = 'insert') AS inserted"),
        F.expr("count_if(action = 'update') AS updated"),
    )
    return (
        read_archive(spark, path)
        .groupBy(*report_keys)
        .agg(F.count("*").alias("n_rows"), sum_valid_prices("price").alias("price_sum"))
        .join(action_counts, report_keys, "left")
        .fillna(0, ["inserted", "updated"])
        .selectExpr(
            *report_keys,
            "inserted",
            "updated",
            "n_rows - inserted - updated AS unchanged",
            "price_sum",
        )
    )


def _filter_to_matching_dates(reference: DataFrame, df: DataFrame) -> DataFrame:
    dates = reference.agg(F.collect_set("quote_date")).first()[0]
    return df.filter(F.col("quote_date").isin(dates))


def _repartition_by_snapshot_range(df: DataFrame) -> DataFrame:
    """Range-partition evenly without splitting snapshots, so small dates get few files and large ones span tasks."""
    return df.repartitionByRange(
        estimate_num_partitions(df), "quote_date", *SNAPSHOT_KEYS
    )


def _overwrite_date_partitions(df: DataFrame, path: str) -> None:
    """Overwrite date partitions with one file per task and date, sorted to improve compression."""
    overwrite_partitions(
        df.sortWithinPartitions("quote_date", *ARCHIVE_KEYS), path, "quote_date"
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only archive into deduplicated date partitions and return a summary per date."""
    history = read_history(spark, data_dir)
    path = new_scratch_path(spark, "archive")
    compact(history, path)
    return build_compaction_report(history, path)


def archive_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an archive copy from the topics and count inserted, updated and unchanged rows per feed and date."""
    path = new_scratch_path(spark, "archive")
    compact(read_history(spark, data_dir), path)
    messages = open_stored_broker(spark, data_dir).scan(QUOTES_TOPIC, OTC_TOPIC)
    return backfill(
        messages_to_archive_rows(messages, read_table(spark, data_dir, "feeds")), path
    )
