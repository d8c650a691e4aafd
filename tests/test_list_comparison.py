"""Tests for detecting entries and exits between a feed's consecutive list snapshots."""

from tests.support.compare import assert_same_rows
from tests.support.tables import at, write_tables
from tickloom import workspace
from tickloom.catalog import load_reference_sql
from tickloom.plans.lists.membership import list_entries_exits


def test_deduplicates_symbols_keeping_min_non_null_position(spark, tmp_path):
    snapshots = {
        0: [(0, "A"), (3, "B"), (1, "B"), (1, "B"), (2, None)],
        5: [(4, "A"), (None, "b"), (2, "b"), (7, "b"), (0, "")],
    }
    history = [
        (1, at(seconds), *entry, None, None, None, None, at(9))
        for seconds in snapshots
        for entry in snapshots[seconds]
    ]
    movements = [("B", "left", 1), ("b", "entered", 2), ("", "entered", 0)]
    expected = [
        (1, at(5), symbol, at(0), movement, position)
        for symbol, movement, position in movements
    ]
    assert_same_rows(
        list_entries_exits(spark, write_tables(tmp_path, quote_history=history).path),
        expected,
    )


def test_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    history = [
        (1, at(poll), position, f"S{poll + position}", None, None, None, None, at(poll))
        for poll in range(200)
        for position in range(5)
    ]
    tables = write_tables(tmp_path, quote_history=history)
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 50)
    movements_df = list_entries_exits(spark, tables.path)
    assert movements_df.rdd.getNumPartitions() >= 20
    assert_same_rows(movements_df, tables.sql(load_reference_sql(list_entries_exits)))
