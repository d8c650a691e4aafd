"""Tests that evaluate the models on held-out days and check for leakage of future data."""

import json
from datetime import UTC, datetime, time
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, message, write_tables
from tickloom.catalog import load_reference_sql
from tickloom.plans.models import anomalies, exits, move_sizes, segments
from tickloom.sources.tables import read_history, read_table

SPLIT_TIME = datetime(2025, 3, 24, tzinfo=UTC)


def test_exit_model_outperforms_base_rate(spark, tables):
    scored = exits.list_exit_model(spark, tables.path).toArrow()
    examples = collect_rows(
        tables.sql(load_reference_sql(exits.list_exit_model, "actual_exits"))
    )
    held_out = [example[:4] for example in examples if example[1] >= SPLIT_TIME]
    assert_same_rows(scored.drop_columns("exit_probability"), held_out)
    exited, probability = (
        scored[name].to_pandas() for name in ("exited", "exit_probability")
    )
    assert probability.between(0, 1).all()
    if len(scored) >= 5000:
        n_exits = exited.sum()
        roc_auc = (
            (probability.rank()[exited].sum() - n_exits * (n_exits + 1) / 2)
            / n_exits
            / (~exited).sum()
        )
        base_rate = np.mean(
            [label for *_, label, next_ts in examples if next_ts < SPLIT_TIME]
        )
        assert roc_auc >= 0.75
        assert ((probability - exited) ** 2).mean() < ((base_rate - exited) ** 2).mean()


def test_exit_probabilities_do_not_leak_future_data(spark, small_tables):
    history = read_history(spark, small_tables.path)
    feeds = read_table(spark, small_tables.path, "feeds")
    within_cutoff = F.col("snapshot_ts") <= at(hours=16, days=-6)
    perturbed_history = history.withColumn(
        "symbol", F.when(within_cutoff, F.col("symbol")).otherwise(F.reverse("symbol"))
    )
    original, perturbed = (
        sorted(
            collect_rows(
                exits.predict_exits(df, feeds).where(within_cutoff).drop("exited")
            )
        )
        for df in (history, perturbed_history)
    )
    assert original and [row[:3] for row in original] == [row[:3] for row in perturbed]
    assert [row[3] for row in original] == pytest.approx(
        [row[3] for row in perturbed], rel=1e-6
    )


def test_size_forecasts_outperform_median_baseline(spark, tables):
    forecast = move_sizes.move_size_forecast(spark, tables.path).toArrow()
    sizes = collect_rows(
        tables.sql(
            load_reference_sql(move_sizes.move_size_forecast, "actual_move_sizes")
        )
    )
    held_out = [
        (symbol, day, size)
        for symbol, day, size, n_earlier in sizes
        if n_earlier >= 3 and day >= SPLIT_TIME.date()
    ]
    assert_same_rows(forecast.drop_columns("predicted_size"), held_out)
    actual, predicted = (
        forecast[name].to_numpy() for name in ("actual_size", "predicted_size")
    )
    assert (np.isfinite(predicted) & (predicted >= 0)).all()
    if len(forecast) >= 500:
        median = np.median(
            [size for _, day, size, _ in sizes if day < SPLIT_TIME.date()]
        )
        assert np.abs(predicted - actual).mean() < 0.95 * np.abs(median - actual).mean()


def test_size_forecasts_do_not_leak_same_day_or_future_data(spark, small_tables):
    history = read_history(spark, small_tables.path)
    cutoff_date = at(days=-6).date()
    factor = F.when(
        F.col("snapshot_ts") < datetime.combine(cutoff_date, time(), UTC), 1
    ).otherwise(7)
    perturbed_history = history.withColumn(
        "changes_percentage", F.col("changes_percentage") * factor
    )
    original, perturbed = (
        collect_rows(
            move_sizes.forecast_sizes(df)
            .where(F.col("quote_date") <= cutoff_date)
            .drop("actual_size")
        )
        for df in (history, perturbed_history)
    )
    assert original
    assert_same_rows(original, perturbed)


def test_clusters_are_compact_and_converged(spark, tables):
    clustered = segments.symbol_clusters(spark, tables.path).toArrow()
    expected_features = tables.sql(load_reference_sql(segments.symbol_traits))
    assert_same_rows(clustered.drop_columns("cluster_no"), expected_features)
    labels = clustered["cluster_no"].to_numpy()
    assert set(labels) <= {0, 1, 2, 3}
    if len(labels) >= 100:
        points = clustered.select(list(segments.FEATURES)).to_pandas().to_numpy()
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert len(set(labels)) == 4
        centroids = [
            points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)
        ]
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (
            squared_distances[np.arange(len(points)), labels].sum()
            <= (points**2).sum() / 2
        )


def test_anomaly_scores_are_finite_and_consistent_with_reason(spark, tables):
    scored = anomalies.unusual_snapshot_scores(spark, tables.path).collect()
    assert len({(row.feed_id, row.snapshot_ts) for row in scored}) == len(scored)
    for row in scored:
        assert row.score is None or 0 <= row.score < float("inf")
        assert (row.reason is not None) == (
            (row.score or 0) >= anomalies.ANOMALY_THRESHOLD
        )
        assert row.reason is None or row[f"{row.reason}_score"] == row.score


def test_detects_injected_anomalies_without_false_positives(spark, tmp_path):
    rng = Random(3)

    def make_snapshot(size, price_factor=1.0, move_factor=1.0):
        prices = [(10 + position) * rng.uniform(0.98, 1.02) for position in range(size)]
        prices[0] *= price_factor
        return [
            (f"S{position}", price, rng.uniform(0.5, 2) * move_factor)
            for position, price in enumerate(prices)
        ]

    # Feed 1 sends twenty new quotes per snapshot. Feed 2 sends five, normally unchanged from the previous snapshot.
    static_snapshot = make_snapshot(5)
    archived = [(1, step, make_snapshot(20)) for step in range(60)] + [
        (2, step, static_snapshot) for step in range(60)
    ]
    history = [
        (
            feed_id,
            at(60 * step, hours=14, days=-1),
            position,
            symbol,
            None,
            0.0,
            price,
            change_pct,
            at(),
        )
        for feed_id, step, quotes in archived
        for position, (symbol, price, change_pct) in enumerate(quotes)
    ]
    repeated_snapshot = make_snapshot(20)
    # On day two, one of feed 1's symbols has a stock split. On day three, the feed reports all prices in cents.
    live_cases = [
        (1, 14, make_snapshot(20), None),
        (1, 14.1, make_snapshot(5), "partial"),
        (1, 14.15, [], "partial"),
        (1, 14.2, make_snapshot(20, price_factor=10), "price"),
        (1, 14.3, make_snapshot(20, move_factor=8), "move"),
        (1, 14.4, repeated_snapshot, None),
        (1, 14.5, repeated_snapshot, "frozen"),
        (1, 22, repeated_snapshot, None),
        *(
            (1, 38 + step / 10, make_snapshot(20, price_factor=1 / 3), None)
            for step in range(3)
        ),
        (
            1,
            62,
            [
                (symbol, 100 * price, change_pct)
                for symbol, price, change_pct in make_snapshot(20)
            ],
            "price",
        ),
        (2, 14, static_snapshot, None),
        (2, 14.1, static_snapshot, None),
    ]
    messages = [
        message(
            offset,
            json.dumps(
                [
                    dict(zip(("symbol", "price", "changesPercentage"), quote))
                    for quote in quotes
                ]
            ),
            key=f"feed-{feed_id}",
            seconds=3600 * hour,
        )
        for offset, (feed_id, hour, quotes, _) in enumerate(live_cases)
    ]
    feeds = [
        (feed_id, f"feed-{feed_id}", "quotes", "https://api.invalid", None, 60)
        for feed_id in (1, 2)
    ]
    tables = write_tables(
        tmp_path, quote_history=history, topic_messages=messages, feeds=feeds
    )
    scored = anomalies.unusual_snapshot_scores(spark, tables.path).orderBy(
        "feed_id", "snapshot_ts"
    )
    assert [row.reason for row in scored.collect()] == [
        reason for *_, reason in live_cases
    ]
