"""Topic load monitoring: throughput per partition and heavy-hitter symbols."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, slot_start, utc_date, utc_midnight
from tickloom.functions.values import decode_utf8
from tickloom.operators.picking import top_n_per_group
from tickloom.operators.records import parse_message_records, parse_records
from tickloom.operators.usable import filter_valid_symbols
from tickloom.schemas import QUOTE_SCHEMA
from tickloom.sinks.upsert import UpsertTable
from tickloom.streaming.jobs import UpsertJob

_WINDOW_KEYS = ("topic", "msg_partition", "window_start")
# Metric name -> (per-message SQL expression, aggregate function).
_THROUGHPUT_METRICS = {
    "n_messages": ("1L", F.sum),
    "n_keyless": ("bigint(msg_key IS NULL)", F.sum),
    "total_bytes": ("bigint(zeroifnull(length(msg_value)))", F.sum),
    "max_bytes": ("zeroifnull(length(msg_value))", F.max),
    "n_quotes": ("bigint(zeroifnull(array_size(records)))", F.sum),
}


@dataclass
class TopicThroughput(UpsertJob):
    """Count messages, bytes and quotes per topic partition and window.

    By default, each batch adds its totals to the table, so the query is stateless. With `max_late_seconds`,
    Spark keeps the totals of open windows as state and drops messages that are too late for the watermark.
    """

    window_seconds: int = 5 * MINUTE
    max_late_seconds: int | None = None

    topics = ()
    output_mode = "update"

    def open_table(self) -> UpsertTable:
        schema = (
            "topic STRING, msg_partition INT, window_start TIMESTAMP, "
            "n_messages BIGINT, n_keyless BIGINT, total_bytes BIGINT, max_bytes INT, n_quotes BIGINT"
        )
        return self.table_by_time("windows", schema, "window_start", self.combine)

    def prepare(self, source: DataFrame) -> DataFrame:
        metrics = parse_records(
            source, decode_utf8("msg_value"), QUOTE_SCHEMA
        ).selectExpr(
            "topic",
            "msg_partition",
            "msg_timestamp",
            *(f"{expr} AS {name}" for name, (expr, _) in _THROUGHPUT_METRICS.items()),
        )
        if self.max_late_seconds is None:
            windowed = metrics.withColumn(
                "window_start", slot_start("msg_timestamp", self.window_seconds)
            )
        else:
            window = F.window("msg_timestamp", f"{self.window_seconds} seconds")
            watermarked = metrics.withWatermark(
                "msg_timestamp", f"{self.max_late_seconds} seconds"
            )
            windowed = _aggregate_throughput(
                watermarked, "topic", "msg_partition", window
            ).withColumn("window_start", F.col("window.start"))
        return windowed.select(*_WINDOW_KEYS, *_THROUGHPUT_METRICS)

    def combine(self, df: DataFrame) -> DataFrame:
        if self.max_late_seconds is None:
            return _aggregate_throughput(df, *_WINDOW_KEYS)
        # Each update is a window's running total, which never decreases, so the maximum is the latest value.
        return df.groupBy(*_WINDOW_KEYS).agg(
            *(F.max(name).alias(name) for name in _THROUGHPUT_METRICS)
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        if self.max_late_seconds is not None and self.table.has_applied(batch_id):
            # This batch is already committed to the table, but the state store only advances if it is recomputed.
            batch.write.format("noop").mode("append").save()
        super().write(batch, batch_id)


def _aggregate_throughput(metrics: DataFrame, *keys: Column | str) -> DataFrame:
    return metrics.groupBy(*keys).agg(
        *(
            agg_func(name).alias(name)
            for name, (_, agg_func) in _THROUGHPUT_METRICS.items()
        )
    )


@dataclass
class HeavyHitterSymbols(UpsertJob):
    """Find symbols with at least `min_share` of a day's quotes, tracking fewer than `counters` symbols per day.

    Uses a mergeable Misra-Gries sketch (Agarwal et al., "Mergeable Summaries", 2012). When a day has too
    many counters, all are decremented by the same amount and those no longer positive are dropped. A row
    with a null symbol stores the day's exact total and the cumulative decrement, `slack`. Estimates never
    undercount, and overcount by at most the day's total divided by `counters`.
    """

    min_share: float = 0.005
    counters: int = 1000

    def open_table(self) -> UpsertTable:
        schema = "quote_date DATE, symbol STRING, n BIGINT, slack BIGINT"
        return self.table_by_time(
            "counters", schema, utc_midnight("quote_date"), self.combine
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        quotes = filter_valid_symbols(
            parse_message_records(source, "symbol STRING", ["msg_timestamp"])
        )
        with_date = quotes.withColumn("quote_date", utc_date("msg_timestamp"))
        return with_date.selectExpr(
            "quote_date",
            "explode(array(symbol, NULL)) AS symbol",
            "1L AS n",
            "0L AS slack",
        )

    def combine(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy("quote_date", "symbol").agg(
            F.sum("n").alias("n"), F.sum("slack").alias("slack")
        )
        top_counts = top_n_per_group(
            counts,
            ["quote_date", F.isnull("symbol")],
            [F.desc("n"), "symbol"],
            self.counters,
        )
        cutoff_count = F.max(
            F.when(
                F.isnotnull("symbol") & (F.col("place") == self.counters), F.col("n")
            )
        )
        return (
            top_counts.withColumn(
                "cut", F.zeroifnull(cutoff_count.over(Window.partitionBy("quote_date")))
            )
            .selectExpr(
                "quote_date",
                "symbol",
                "IF(symbol IS NULL, n, n - cut) AS n",
                "IF(symbol IS NULL, slack + cut, 0) AS slack",
            )
            .filter("n > 0")
        )

    def read(self) -> DataFrame:
        counters = self.table.read()
        daily_totals = counters.filter("symbol IS NULL").selectExpr(
            "quote_date", "n AS day_total", "slack"
        )
        return (
            filter_valid_symbols(counters.drop("slack"))
            .join(daily_totals, "quote_date")
            .selectExpr("quote_date", "symbol", "n + slack AS est_quotes", "day_total")
            .filter(F.expr("est_quotes / day_total") >= self.min_share)
        )


def topic_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, bytes and quotes per topic partition in five-minute windows."""
    return TopicThroughput.over_stored_topics(spark, data_dir)


def heavy_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for at least 0.5% of a day's live quotes, with estimated counts."""
    return HeavyHitterSymbols.over_stored_topics(spark, data_dir)
