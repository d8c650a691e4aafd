"""Tests for symbol membership streaks in a feed's list. All test data is synthetic."""

from collections import Counter
from unittest.mock import Mock

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import get_shuffle_keys
from tests.support.tables import at, write_tables
from tickloom.catalog import load_reference_sql
from tickloom.operators.ordered import merge_adjacent
from tickloom.plans.history import get_list_members, get_list_snapshots
from tickloom.plans.lists import membership, stretches
from tickloom.plans.lists.membership import list_streaks
from tickloom.sources.tables import read_history


def make_snapshot_rows(feed_id, snapshot_ts, *entries):
    return [
        (feed_id, snapshot_ts, list_pos, symbol, None, None, None, None, at(9))
        for list_pos, symbol in entries
    ]


def partition_history_by_time_range(spark, tables):
    history = read_history(spark, tables.path)
    return stretches.FeedSegments(get_list_snapshots(history, sized=True)).shuffle(
        history
    )


@pytest.fixture(scope="module")
def busy_feed(tmp_path_factory):
    """A feed with 40,000 polls within an hour, plus one outlier timestamped centuries earlier."""
    history = make_snapshot_rows(1, at(days=-200_000), (0, "A"))
    for poll in range(40_000):
        history += make_snapshot_rows(
            1, at(poll / 12), (poll % 2, "A"), (1 - poll % 2, f"S{poll // 7 % 3}")
        )
    return write_tables(tmp_path_factory.mktemp("busy"), quote_history=history)


def test_shuffles_quotes_once_then_only_boundary_runs(spark, busy_feed, monkeypatch):
    for name in ("merge_adjacent", "merge_runs"):
        monkeypatch.setattr(membership, name, Mock(wraps=getattr(membership, name)))
    list_streaks(spark, busy_feed.path)
    assert get_shuffle_keys(
        merge_adjacent(*membership.merge_adjacent.call_args.args)
    ) == [stretches.SEGMENT_KEYS]
    # Each list has two symbols, so there are two runs on each side of a segment boundary.
    n_boundaries = (
        partition_history_by_time_range(spark, busy_feed)
        .select("stretch")
        .distinct()
        .count()
        - 1
    )
    assert membership.merge_runs.call_args.args[0].count() <= 4 * n_boundaries < 400


def test_run_detection_prunes_columns_and_uses_equi_joins(
    spark, awkward, monkeypatch, capsys
):
    monkeypatch.setattr(membership, "materialize", Mock(wraps=membership.materialize))
    list_streaks(spark, awkward.path)
    membership.materialize.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<feed_id:bigint,snapshot_ts:timestamp,list_pos:int,symbol:string>"
        in plan
    )
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_skewed_feed_is_split_across_partitions_without_breaking_streaks(
    spark, busy_feed, monkeypatch
):
    monkeypatch.setattr(stretches, "ROWS_PER_TASK", 3200)
    partition_sizes = Counter(
        collect_rows(
            partition_history_by_time_range(spark, busy_feed).selectExpr(
                "spark_partition_id()"
            )
        )
    )
    assert (
        len(partition_sizes) >= 20
        and max(partition_sizes.values()) < partition_sizes.total() / 10
    )
    assert_same_rows(
        list_streaks(spark, busy_feed.path),
        busy_feed.sql(load_reference_sql(list_streaks)),
    )


@pytest.mark.parametrize("n_stretches", [1, 20, 100_000])
def test_streaks_are_independent_of_segment_boundaries(
    spark, awkward, settings, monkeypatch, n_stretches
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(stretches, "STRETCHES_PER_TASK", n_stretches)
    assert_same_rows(
        list_streaks(spark, awkward.path), awkward.sql(load_reference_sql(list_streaks))
    )


def test_segmented_feed_count_respects_broadcast_limit(spark, tmp_path, monkeypatch):
    history = []
    for poll in range(50):
        history += make_snapshot_rows(1, at(hours=poll), (0, "A")) + make_snapshot_rows(
            2 + poll % 10, at(hours=poll), (0, "A")
        )
    monkeypatch.setattr(stretches, "MAX_BROADCAST_ROWS", 3)
    segmented = partition_history_by_time_range(
        spark, write_tables(tmp_path, quote_history=history)
    ).filter("stretch != 0")
    assert_same_rows(segmented.select("feed_id").distinct(), [(1,)])


def test_streaks_ignore_rows_with_null_feed_timestamp_or_symbol(spark, tmp_path):
    history = [
        *make_snapshot_rows(1, at(0), (None, "A"), (5, "A"), (3, "A"), (1, "")),
        *make_snapshot_rows(1, at(1), (0, None)),
        *make_snapshot_rows(1, at(days=400), (4, "A"), (None, "a")),
        *make_snapshot_rows(1, at(days=401), (0, None)),
        *make_snapshot_rows(1, None, (0, "A")),
        *make_snapshot_rows(None, at(0), (0, "A")),
    ]
    expected = [
        (1, "A", at(0), at(days=400), 2, 3, True),
        (1, "", at(0), at(0), 1, 1, False),
        (1, "a", at(days=400), at(days=400), 1, None, True),
    ]
    assert_same_rows(
        list_streaks(spark, write_tables(tmp_path, quote_history=history * 2).path),
        expected,
    )


def test_list_members_keep_null_keys_and_use_min_non_null_position(spark, tmp_path):
    history = make_snapshot_rows(
        None, None, (None, "A"), (2, "A"), (1, "A"), (1, "B"), (None, "C"), (0, None)
    )
    members = get_list_members(
        read_history(spark, write_tables(tmp_path, quote_history=history * 2).path)
    )
    assert_same_rows(
        members, [(None, None, "A", 1), (None, None, "B", 1), (None, None, "C", None)]
    )


def test_empty_archive_has_no_streaks(spark, tmp_path):
    assert_same_rows(list_streaks(spark, write_tables(tmp_path).path), [])
