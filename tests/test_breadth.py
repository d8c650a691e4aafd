"""Tests for market breadth (advancers and decliners per snapshot). All quotes are synthetic."""

from math import inf, nan
from unittest.mock import Mock

from tests.support.compare import assert_same_rows
from tests.support.plans import get_shuffle_keys
from tests.support.tables import at, write_tables
from tickloom.plans.lists import breadth
from tickloom.schemas import SNAPSHOT_KEYS


def snapshot(feed_id, snapshot_ts, *entries):
    return [
        (feed_id, snapshot_ts, list_pos, symbol, None, None, None, change_pct, at(9))
        for list_pos, symbol, change_pct in entries
    ]


def test_quotes_are_shuffled_once(spark, awkward, monkeypatch):
    monkeypatch.setattr(breadth, "materialize", Mock(wraps=breadth.materialize))
    breadth.market_breadth(spark, awkward.path)
    assert get_shuffle_keys(breadth.materialize.call_args.args[0]) == [SNAPSHOT_KEYS]


def test_deduplicates_symbols_keeping_first_valid_entry(spark, tmp_path):
    invalid_entries = [
        (None, "A", 50.0),
        (0, "A", nan),
        (1, None, 7.0),
        (2, "B", inf),
        (3, "C", None),
        (None, "D", 1.0),
    ]
    valid_entries = [
        (5, "A", 9.0),
        (4, "A", -1.0),
        (6, "a", 0.0),
        (7, "", 3.0),
        (8, "B", 4.0),
    ]
    tables = write_tables(
        tmp_path, quote_history=snapshot(1, at(0), *invalid_entries, *valid_entries) * 2
    )
    assert_same_rows(
        breadth.market_breadth(spark, tables.path), [(1, at(0), 4, 2, 1, 1, 1.5, 1)]
    )


def test_keeps_snapshots_with_null_keys_or_no_valid_entries(spark, tmp_path):
    history = [
        *snapshot(1, at(0), (0, "A", 2.0)),
        *snapshot(1, at(5), (0, None, 1.0), (1, "A", nan)),
        *snapshot(1, None, (0, "A", -2.0)),
        *snapshot(None, at(0), (0, "A", 0.0)),
    ]
    expected = [
        (1, at(0), 1, 1, 0, 0, 2.0, 1),
        (1, at(5), 0, 0, 0, 0, None, 1),
        (1, None, 1, 0, 1, 0, -2.0, -1),
        (None, at(0), 1, 0, 0, 1, 0.0, 0),
    ]
    assert_same_rows(
        breadth.market_breadth(
            spark, write_tables(tmp_path, quote_history=history).path
        ),
        expected,
    )


def test_empty_history_returns_no_rows(spark, tmp_path):
    assert_same_rows(breadth.market_breadth(spark, write_tables(tmp_path).path), [])
