"""Anomaly detection for live snapshots that are well formed but deviate from their feed's baseline.

Fixed rules do not suit every feed: five quotes may be a complete or a partial list, and an unchanged
list may be normal or stale depending on the polling interval. Baselines are therefore fitted per feed
from the archive. All scores are in robust standard deviations, so they are comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import is_market_open, seconds_between
from tickloom.functions.values import is_finite, is_valid_price, null_unless
from tickloom.operators.lookups import lookup_join
from tickloom.operators.ordered import (
    RunningAggregate,
    with_lag,
    with_running_aggregates,
)
from tickloom.operators.picking import last_per
from tickloom.operators.usable import filter_valid_prices
from tickloom.plans.history import with_quote_date, snapshot_ordering
from tickloom.schemas import ARCHIVE_KEYS, MESSAGE_ID_COLUMNS, SNAPSHOT_KEYS
from tickloom.sources.tables import read_history, read_table
from tickloom.streaming.providers import parse_provider_quotes
from tickloom.workspace import materialize

ANOMALY_THRESHOLD = 4.0
# The median and the quantiles one standard deviation below and above it in a normal distribution.
_SPREAD_QUANTILES = [0.16, 0.5, 0.84]
# Minimum spread per metric (all on a log scale), so that low-variance feeds are not flagged for small changes.
_MIN_SPREAD = {"size": 0.1, "move": 0.2, "price": 0.1}
_MIN_MOVE = 0.1


@dataclass(frozen=True)
class Baselines:
    """Baseline statistics: `feeds` has one row per feed, and `prices` one per feed and symbol."""

    feeds: DataFrame
    prices: DataFrame


def fit_baselines(history: DataFrame) -> Baselines:
    """Fit baselines using quantiles instead of means and standard deviations, for robustness to archived outliers."""
    feeds = (
        _compute_snapshot_metrics(history)
        .groupBy("feed_id")
        .agg(
            F.percentile_approx("size", _SPREAD_QUANTILES, 1000).alias("usual_size"),
            F.percentile_approx("move", _SPREAD_QUANTILES, 1000).alias("usual_move"),
            F.expr(
                "(count_if(repeats) + 0.01D) / (count(repeats) + 0.02D) AS repeat_rate"
            ),
            F.expr("percentile_approx(pause, 0.5, 1000) AS usual_pause"),
        )
    )
    prices = (
        with_quote_date(filter_valid_prices(history))
        .groupBy("feed_id", "symbol", "quote_date")
        .agg(F.avg(F.log("price")).alias("day_price"))
        .groupBy("feed_id", "symbol")
        .agg(
            F.percentile_approx("day_price", _SPREAD_QUANTILES, 1000).alias(
                "usual_price"
            )
        )
    )
    return Baselines(feeds, prices)


def score_snapshots(
    messages: DataFrame,
    feeds: DataFrame,
    baselines: Baselines,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return each live snapshot's score per anomaly type, the maximum, and its `reason` if it reaches `threshold`.

    - `frozen`: the snapshot has been unchanged during trading hours for improbably long for this feed.
    - `partial`: the snapshot has too few valid quotes, or is empty or unparseable.
    - `price`: one price is an outlier for its symbol, or all prices deviate from their archive baselines.
    - `move`: the mean absolute move is too large.

    A score is null where the archive provides no baseline.
    """
    feed_keys = feeds.select(
        "feed_id", "topic", F.col("feed_name").cast("binary").alias("msg_key")
    )
    matched = lookup_join(
        messages, feed_keys, ["topic", "msg_key"], salt=MESSAGE_ID_COLUMNS
    )
    deduplicated = last_per(matched, ["feed_id", "msg_timestamp"], MESSAGE_ID_COLUMNS)
    column_mapping = {
        "msg_timestamp": "snapshot_ts",
        "changesPercentage": "changes_percentage",
    }
    quotes = parse_provider_quotes(
        deduplicated, keep=["feed_id"], keep_empty=True
    ).withColumnsRenamed(column_mapping)
    quotes = materialize(
        quotes.select(*ARCHIVE_KEYS, "symbol", "price", "changes_percentage"),
        "live-quotes",
    )

    price_score = F.expr("greatest(max(off_both), min(off_archive)) AS price_score")
    snapshots = materialize(
        _compute_snapshot_metrics(
            _with_price_deviations(quotes, baselines), price_score
        ),
        "live-snapshots",
    )
    changed_at = RunningAggregate.max(F.expr("IF(repeats, NULL, snapshot_ts)"))
    polls_unchanged = seconds_between("changed_at", "snapshot_ts") / F.col(
        "usual_pause"
    )
    scores = {
        "frozen": F.sqrt(-2 * F.log("repeat_rate") * polls_unchanged),
        "partial": _positive_part(-_robust_z_score(F.col("size"), "size")),
        "price": F.col("price_score"),
        "move": _positive_part(_robust_z_score(F.col("move"), "move")),
    }
    top_anomaly = F.greatest(
        *(
            F.struct(score.alias("score"), F.lit(kind).alias("kind"))
            for kind, score in scores.items()
        )
    )
    return (
        with_running_aggregates(snapshots, snapshot_ordering(), changed_at=changed_at)
        .join(baselines.feeds, "feed_id", "left")
        .select(
            *SNAPSHOT_KEYS,
            "n_quotes",
            *(score.alias(f"{kind}_score") for kind, score in scores.items()),
            top_anomaly["score"].alias("score"),
            null_unless(top_anomaly["score"] >= threshold, top_anomaly["kind"]).alias(
                "reason"
            ),
        )
    )


def _with_price_deviations(quotes: DataFrame, baselines: Baselines) -> DataFrame:
    """Add each price's deviation from its baseline, and the lesser of that and its deviation from the daily median.

    A stock split permanently shifts one symbol's price, which must not flag every later snapshot.
    """
    daily_keys = ["feed_id", "symbol", "quote_date"]
    log_prices = with_quote_date(quotes).withColumn(
        "log_price", F.log(null_unless(is_valid_price("price"), "price"))
    )
    daily_medians = log_prices.groupBy(*daily_keys).agg(
        F.expr("percentile_approx(log_price, 0.5, 1000) AS day_level")
    )
    baseline_deviation = F.abs(_robust_z_score(F.col("log_price"), "price"))
    daily_deviation = F.expr("abs(log_price - day_level)") / _MIN_SPREAD["price"]
    return (
        log_prices.join(daily_medians, daily_keys, "left")
        .join(baselines.prices, ["feed_id", "symbol"], "left")
        .withColumn("off_archive", baseline_deviation)
        .withColumn(
            "off_both",
            null_unless(
                F.isnotnull("off_archive"), F.least("off_archive", daily_deviation)
            ),
        )
    )


def _compute_snapshot_metrics(quotes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute per-snapshot metrics. `repeats` is null outside market hours and for a feed's first snapshot.

    Metrics are derived from means and the maximum position, so replayed snapshots do not affect them.
    """
    n_quotes = F.zeroifnull(F.max("list_pos").cast("bigint") + 1)
    valid_fraction = F.count_if(
        F.isnotnull("symbol") & is_valid_price("price")
    ) / F.count("*")
    abs_move = null_unless(is_finite("changes_percentage"), F.abs("changes_percentage"))
    metrics = quotes.groupBy(*SNAPSHOT_KEYS).agg(
        n_quotes.alias("n_quotes"),
        F.log1p(n_quotes * valid_fraction).alias("size"),
        F.log(F.avg(abs_move) + _MIN_MOVE).alias("move"),
        F.avg(F.hash("list_pos", "symbol", "price")).alias("content"),
        *extra_aggs,
    )
    return with_lag(
        metrics,
        snapshot_ordering(),
        previous_content="content",
        previous_ts="snapshot_ts",
    ).withColumns(
        {
            "repeats": null_unless(
                is_market_open("snapshot_ts"),
                F.expr("content = previous_content AND n_quotes > 0"),
            ),
            "pause": seconds_between("previous_ts", "snapshot_ts"),
        }
    )


def _robust_z_score(value: Column, metric: str) -> Column:
    lower, median, upper = (F.col(f"usual_{metric}")[i] for i in range(3))
    return (value - median) / F.greatest(
        (upper - lower) / 2, F.lit(_MIN_SPREAD[metric])
    )


def _positive_part(value: Column) -> Column:
    return F.when(value <= 0, 0.0).otherwise(value)


def unusual_snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every live snapshot from a known feed against that feed's baseline."""
    baselines = fit_baselines(read_history(spark, data_dir))
    return score_snapshots(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "feeds"),
        baselines,
    )
