"""Tests for the large-group operators, using tiny slices and tiles to exercise every boundary."""

import statistics
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, group_by_key
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import find_correlated_pairs
from tickloom.operators.lookups import lookup_join, salted_join
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    as_of_join,
    merge_runs,
    with_lead,
    with_lag,
    with_running_aggregates,
)
from tickloom.operators.pairs import (
    find_frequent_pairs,
    find_similar_sets,
    tiled_join,
    tiled_pairs,
)
from tickloom.operators.quantiles import compute_medians
from tickloom.operators.smoothing import with_exponential_means
from tickloom.operators.trailing import compute_rolling_stats

SERIES_SCHEMA = "key STRING, step BIGINT, value BIGINT"


@pytest.fixture
def series():
    """Return rows for a hot key, a small key and a single-row key, ordered by step within each key."""
    rng = Random(2)
    steps = sorted(rng.sample(range(-300, 300), 400))
    rows = [
        (rng.choice(["hot"] * 9 + ["cold"]), step, rng.choice([0, 0, 0, 1, -5]))
        for step in steps
    ]
    return [*rows, ("one", 0, 1)]


@pytest.fixture(params=[0, 3, 30], ids=["row slices", "short slices", "long slices"])
def ordering(request, spark):
    return Ordering.by_number(["key"], "step", log2_width=request.param)


def group_rows_by_key(rows):
    return group_by_key(rows, lambda row: row[0]).values()


def same_value(window):
    return F.lag("value").over(window) == F.col("value")


def test_running_aggregates_span_slice_boundaries(spark, series, ordering):
    expected = []
    for rows in group_rows_by_key(series):
        values = [value for *_, value in rows]
        running = zip(
            accumulate(values), accumulate(values, max), accumulate(values, min)
        )
        expected += [
            (*row, n, *totals) for n, (row, totals) in enumerate(zip(rows, running), 1)
        ]
    aggregates = dict(
        n=RunningAggregate.count(),
        total=RunningAggregate.sum("value"),
        high=RunningAggregate.max("value"),
        low=RunningAggregate.min("value"),
    )
    assert_same_rows(
        with_running_aggregates(
            spark.createDataFrame(series, SERIES_SCHEMA), ordering, **aggregates
        ),
        expected,
    )


def test_lag_and_lead_span_slice_boundaries_and_preserve_nulls(spark, series, ordering):
    series = [
        (None if key == "cold" else key, step, value or None)
        for key, step, value in series
    ]
    expected = []
    for rows in group_rows_by_key(series):
        values = [None, *(value for *_, value in rows), None]
        expected += [
            (*row, values[index], values[index + 2]) for index, row in enumerate(rows)
        ]
    lagged_df = with_lag(
        spark.createDataFrame(series, SERIES_SCHEMA), ordering, before="value"
    )
    assert_same_rows(with_lead(lagged_df, ordering, after="value"), expected)


def test_merges_only_adjacent_runs_across_slice_boundaries(spark, series, ordering):
    runs = [
        list(run)
        for rows in group_rows_by_key(series)
        for _, run in groupby(rows, lambda row: row[2])
    ]
    merged_df = merge_runs(
        spark.createDataFrame(series, SERIES_SCHEMA).withColumn("n", F.lit(1)),
        ordering,
        same_value,
        {"step": F.min, "value": F.min, "n": F.sum},
    )
    assert_same_rows(merged_df, [(*run[0], len(run)) for run in runs])


@pytest.mark.parametrize(
    "operator", ["running", "previous", "runs", "as of", "tiled", "lookup", "trailing"]
)
def test_skewed_key_is_spread_across_partitions(spark, settings, operator):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(id) AS time", "id DIV 2 AS value"
    )
    by_time = Ordering.by_time(["key"], "time")
    versions_df = df.toDF("key", "since", "version")
    result_df = {
        "running": lambda: with_running_aggregates(
            df, by_time, total=RunningAggregate.sum("value")
        ),
        "previous": lambda: with_lag(df, by_time, before="value"),
        "runs": lambda: merge_runs(
            df, by_time, same_value, {"time": F.min, "value": F.min}
        ),
        "as of": lambda: as_of_join(df, versions_df, ["key"], "time", "since"),
        "tiled": lambda: tiled_join(df.filter("value < 2"), versions_df, ["key"]),
        "lookup": lambda: lookup_join(df, versions_df.limit(1), ["key"], salt=["time"]),
        "trailing": lambda: compute_rolling_stats(
            df, ["key"], "time", "value", 20_000, crowded_rows=100
        ),
    }[operator]()
    partition_sizes = Counter(
        result_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id DIV 6 AS a"
    )
    lookup_df = spark.range(200).selectExpr("nullif(id DIV 2, 7) AS key", "id AS b")
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], ["a"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("crowded_rows", [0, 100, 1000])
def test_rolling_stats_span_slice_boundaries(spark, series, crowded_rows):
    df = spark.createDataFrame(series, SERIES_SCHEMA).withColumn(
        "time", F.timestamp_seconds("step")
    )
    frames = [
        (row[:2], [v for k, s, v in series if k == row[0] and 0 <= row[1] - s < 200])
        for row in series
    ]
    expected = [
        (*row_key, len(frame), statistics.fmean(frame), min(frame), max(frame))
        for row_key, frame in frames
    ]
    result_df = compute_rolling_stats(df, ["key"], "time", "value", 200, crowded_rows)
    assert_same_rows(result_df.withColumn("time", F.unix_seconds("time")), expected)


def test_medians_are_exact_for_any_sign_and_magnitude(spark):
    rng = Random(4)
    values = [-1e300, -2.0, -1e-9, 0.0, 1e-300, 1.0, 1.0000001, 1.0000002, 7.0, 1e300]
    rows = [(size, rng.choice(values)) for size in range(1, 40) for _ in range(size)]
    expected = [
        (group[0][0], len(group), statistics.median(value for _, value in group))
        for group in group_rows_by_key(rows)
    ]
    assert_same_rows(
        compute_medians(
            spark.createDataFrame(rows, "key INT, value DOUBLE"), ["key"], "value"
        ),
        expected,
    )


def test_exponential_means_carry_state_across_arrow_batches(spark, settings, series):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    expected = [
        (*row, mean)
        for rows in group_rows_by_key(series)
        for row, mean in zip(
            rows,
            accumulate(
                (float(row[2]) for row in rows), lambda acc, x: 0.8 * acc + 0.2 * x
            ),
        )
    ]
    df = spark.createDataFrame(series[::-1], SERIES_SCHEMA)
    assert_same_rows(
        with_exponential_means(df, "key", "step", "value", mean=9), expected
    )


def test_tiled_join_matches_inner_join(spark):
    left = spark.range(60).selectExpr("IF(id < 40, 0, id) AS key", "id AS a")
    right = spark.range(90).selectExpr("IF(id < 50, 0, id) AS key", "id DIV 2 AS b")
    assert_same_rows(
        tiled_join(left, right, ["key"], tile_rows=4), left.join(right, "key")
    )


def test_tiled_pairs_emits_each_pair_once(spark):
    pairs = tiled_pairs(
        spark.range(50).selectExpr("id DIV 47 AS key", "id"), ["key"], tile_rows=4
    )
    assert_same_rows(
        pairs.selectExpr("a.id AS a", "b.id"),
        [*combinations(range(47), 2), (47, 48), (47, 49), (48, 49)],
    )


@pytest.mark.parametrize("wide_block", [0, 6, 1000])
def test_frequent_pairs_are_exact_for_any_wide_block_threshold(spark, wide_block):
    rng = Random(6)
    bitmap_rows = [
        (block, item, rng.choice([1, 1, 3, 2, -(2**63) + 1]))
        for block, size in enumerate([5] * 60 + [14] * 7)
        for item in rng.sample(range(20), size)
    ]
    item_counts, pair_counts = Counter(), Counter()
    for block_rows in group_rows_by_key(bitmap_rows):
        for bit in range(64):
            basket = sorted(item for _, item, bits in block_rows if bits >> bit & 1)
            item_counts.update(basket)
            pair_counts.update(combinations(basket, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 7
    ]
    df = spark.createDataFrame(bitmap_rows, "block INT, item INT, bits BIGINT")
    assert 0 < len(expected) < len(pair_counts)
    assert_same_rows(
        find_frequent_pairs(df, ["block"], min_count=7, wide_block=wide_block), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(7)
    sets = [{0, *rng.sample(range(1, 16), rng.randrange(9))} for _ in range(70)]
    expected = [
        (
            a,
            b,
            len(set_a & set_b),
            len(set_a | set_b),
            len(set_a & set_b) / len(set_a | set_b),
        )
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) / len(set_a | set_b) >= threshold
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    assert expected
    assert_same_rows(
        find_similar_sets(
            spark.createDataFrame(members, "owner INT, item INT"), threshold
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("block_edge", "min_correlation"), [(4, None), (100, None), (4, 0.31)]
)
def test_correlations_are_independent_of_block_size(spark, block_edge, min_correlation):
    rng = Random(8)
    series = {
        f"S{n:02}": {step: rng.gauss(0, 1) for step in rng.sample(range(12), 8)}
        for n in range(24)
    }
    series["FLAT WHERE SHARED"] = {**dict.fromkeys(range(12), 0.1), 99: 5.0}
    series["HIGH"] = {step: 1e6 + rng.random() for step in range(12)}
    item_groups = [sorted(series)[:18], sorted(series)[12:], ["S00"]]
    expected = []
    for a, b in {pair for items in item_groups for pair in combinations(items, 2)}:
        x, y = (
            [series[item][step] for step in series[a].keys() & series[b].keys()]
            for item in (a, b)
        )
        correlation = (
            statistics.correlation(x, y)
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )
        if len(x) >= 6 and (
            min_correlation is None or (correlation or 0) >= min_correlation
        ):
            expected.append((a, b, len(x), correlation))
    rows = [
        (n, item, [*series[item]], [*series[item].values()])
        for n, items in enumerate(item_groups)
        for item in items
    ]
    members_df = spark.createDataFrame(
        rows, "owner INT, item STRING, steps ARRAY<INT>, values ARRAY<DOUBLE>"
    )
    assert_same_rows(
        find_correlated_pairs(members_df, 6, min_correlation, block_edge), expected
    )


def test_connected_components_merge_across_small_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    components = [range(400), range(1000, 1100), range(2000, 2002), range(3000, 3001)]
    edges = [
        *pairwise(components[0]),
        *((1050, leaf) for leaf in components[1]),
        (2001, 2000),
        (3000, 3000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), edges_in_memory=16
    )
    assert_same_rows(
        result_df,
        [(node, nodes[0], len(nodes)) for nodes in components for node in nodes],
    )
