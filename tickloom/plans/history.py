"""Shared views of the quote archive. Replayed rows appear in the archive as exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import utc_date
from tickloom.operators.ordered import Ordering
from tickloom.operators.picking import last_per
from tickloom.operators.usable import (
    filter_valid_moves,
    filter_valid_prices,
    filter_valid_symbols,
)
from tickloom.schemas import ARCHIVE_ORDER, SNAPSHOT_KEYS
from tickloom.workspace import repartition_by_row_count, prevent_broadcast


def with_quote_date(history: DataFrame) -> DataFrame:
    return history.withColumn("quote_date", utc_date("snapshot_ts"))


def get_ticks(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid price ticks, including duplicates, for jobs that only select a first or last row."""
    return filter_valid_prices(history).select(
        "symbol", *ARCHIVE_ORDER, "price", *extra_cols
    )


def get_distinct_ticks(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated valid price ticks, for jobs that count or average them."""
    return get_ticks(history, *extra_cols).distinct()


def get_last_daily_quotes(quotes: DataFrame) -> DataFrame:
    """Return the last row per symbol and `quote_date`."""
    return last_per(with_quote_date(quotes), ["symbol", "quote_date"], ARCHIVE_ORDER)


def daily_moves(history: DataFrame) -> DataFrame:
    """Return the last valid percentage change (`move`) and its `snapshot_ts` per symbol and `quote_date`."""
    moves = filter_valid_moves(history).selectExpr(
        "symbol", *ARCHIVE_ORDER, "changes_percentage AS move"
    )
    return get_last_daily_quotes(moves).select(
        "symbol", "quote_date", "snapshot_ts", "move"
    )


def get_list_members(history: DataFrame, *period_cols: str) -> DataFrame:
    """Return one row per snapshot and symbol, with the symbol's lowest `list_pos`.

    `period_cols` identify the feed's time bucket that contains each snapshot and are kept in the output.
    Input that is already partitioned by feed and period is not shuffled again.
    """
    snapshot_keys = ["feed_id", *period_cols, "snapshot_ts"]
    window = Window.partitionBy(*snapshot_keys).orderBy(
        "symbol", F.asc_nulls_last("list_pos")
    )
    return (
        filter_valid_symbols(history)
        .withColumn("_previous", F.lag("symbol").over(window))
        .filter("symbol IS DISTINCT FROM _previous")
        .select(*snapshot_keys, "symbol", "list_pos")
    )


def get_list_snapshots(history: DataFrame, sized: bool = False) -> DataFrame:
    """Return snapshots with any valid symbol. If `sized`, `n_rows` counts valid-symbol rows, including duplicates."""
    valid_rows = filter_valid_symbols(history).select(*SNAPSHOT_KEYS)
    return (
        valid_rows.groupBy(*SNAPSHOT_KEYS).agg(F.count("*").alias("n_rows"))
        if sized
        else valid_rows.distinct()
    )


def compare_lists(
    history: DataFrame, snapshot_pairs: DataFrame, earlier_col: str, later_col: str
) -> DataFrame:
    """Return every symbol in either snapshot of each pair, given the timestamps in `earlier_col` and `later_col`.

    `earlier_pos` and `later_pos` hold the symbol's lowest position in each snapshot, or null where it is absent.
    Both lists are joined into one row as maps, which avoids shuffling or grouping by symbol.
    """
    position_maps = _list_positions(history)

    def select_positions(ts_col: str, alias: str) -> DataFrame:
        return prevent_broadcast(
            position_maps.selectExpr(
                "feed_id", f"snapshot_ts AS {ts_col}", f"positions AS {alias}"
            )
        )

    zip_expr = "map_zip_with(earlier_list, later_list, (_, a, b) -> named_struct('earlier_pos', a, 'later_pos', b))"
    return (
        snapshot_pairs.join(
            select_positions(earlier_col, "earlier_list"), ["feed_id", earlier_col]
        )
        .join(select_positions(later_col, "later_list"), ["feed_id", later_col])
        .select(
            *snapshot_pairs.columns,
            F.explode(F.expr(zip_expr)).alias("symbol", "positions"),
        )
        .select(*snapshot_pairs.columns, "symbol", "positions.*")
    )


def _list_positions(history: DataFrame) -> DataFrame:
    """Return one row per snapshot with any valid symbol, with a `positions` map of symbol to lowest position."""
    valid_rows = repartition_by_row_count(
        filter_valid_symbols(history).select(*SNAPSHOT_KEYS, "symbol", "list_pos"),
        *SNAPSHOT_KEYS,
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("symbol", F.isnull("list_pos"), "list_pos"))
    )
    dedup_expr = "filter(entries, (entry, i) -> entry.symbol IS DISTINCT FROM get(entries, i - 1).symbol)"
    return (
        valid_rows.groupBy(*SNAPSHOT_KEYS)
        .agg(sorted_entries.alias("entries"))
        .withColumn("best", F.expr(dedup_expr))
        .select(
            *SNAPSHOT_KEYS,
            F.map_from_arrays("best.symbol", "best.list_pos").alias("positions"),
        )
    )


def snapshot_ordering(*extra_keys: str) -> Ordering:
    """Return the time ordering of each feed's snapshots, for tables with one row per snapshot."""
    return Ordering.by_time(["feed_id", *extra_keys], "snapshot_ts")
