"""Skew-tolerant window operations over groups of any size.

A window partitioned by feed, symbol or topic partition sorts each group in one task, and one such
group may hold a third of the data. These operators range-partition each group into slices, process
the slices in parallel, and combine only one or two rows per slice to handle slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, time_slot

SLICE_SECONDS = MINUTE
SLICE_NUMBERS_LOG2 = 14

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Ordering:
    """Grouping `keys`, a total `order` within each group, and a `slice` that is non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice: Column

    @classmethod
    def by_time(
        cls,
        keys: Sequence[str],
        time_col: str,
        *tiebreakers: str,
        seconds: int = SLICE_SECONDS,
    ) -> Ordering:
        return cls(keys, [time_col, *tiebreakers], time_slot(time_col, seconds))

    @classmethod
    def by_number(
        cls,
        keys: Sequence[str],
        number_col: str,
        *tiebreakers: str,
        log2_width: int = SLICE_NUMBERS_LOG2,
    ) -> Ordering:
        return cls(
            keys, [number_col, *tiebreakers], F.shiftright(number_col, log2_width)
        )

    def window(self, partition_col: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)


def burst_key(*order: str) -> Column:
    """Build a key for a narrow range of the sort order by bucketing its last column, which must be an integer."""
    return F.struct(*order[:-1], F.shiftright(order[-1], SLICE_NUMBERS_LOG2))


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the current and all preceding rows of a group. Nulls are ignored."""

    value: Column | str
    aggregate: Aggregate
    merge: Callable[[Column | str, Column | str], Column]

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x))

    @classmethod
    def count(cls) -> RunningAggregate:
        return cls.sum(F.lit(1))

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.max, F.greatest)

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        return cls(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame, ordering: Ordering, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates. The keys must not be null, and `rows` is scanned twice."""
    sliced = rows.withColumn("_slice", ordering.slice)
    slice_keys = [*ordering.keys, "_slice"]
    totals = sliced.groupBy(*slice_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    prefix_window = (
        Window.partitionBy(*ordering.keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = {
        f"_before_{name}": spec.aggregate(name).over(prefix_window)
        for name, spec in columns.items()
    }
    prefix_totals = (
        totals.withColumns(prefix_cols)
        .drop(*columns)
        .dropna(how="all", subset=list(prefix_cols))
    )

    running_window = ordering.window("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        name: spec.merge(
            f"_before_{name}", spec.aggregate(spec.value).over(running_window)
        )
        for name, spec in columns.items()
    }
    return (
        sliced.join(prefix_totals, slice_keys, "left")
        .withColumns(running_cols)
        .drop("_slice", *prefix_cols)
    )


def with_lag(rows: DataFrame, ordering: Ordering, **columns: str) -> DataFrame:
    """For each `new_name=column`, add the value from the group's previous row, or null for the first row."""
    return _with_adjacent_row(rows, ordering, F.lag, "_is_first", columns)


def with_lead(rows: DataFrame, ordering: Ordering, **columns: str) -> DataFrame:
    """For each `new_name=column`, add the value from the group's next row, or null for the last row."""
    return _with_adjacent_row(rows, ordering, F.lead, "_is_last", columns)


def _with_adjacent_row(
    rows: DataFrame,
    ordering: Ordering,
    offset_fn: Aggregate,
    boundary_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    slice_window = ordering.window("_slice")
    boundary_window = ordering.window("_lane")
    boundary_flags = {
        "_is_first": F.isnull(F.lag(F.lit(1)).over(slice_window)),
        "_is_last": F.isnull(F.lead(F.lit(1)).over(slice_window)),
    }
    within_slice_cols = {
        name: offset_fn(source).over(slice_window) for name, source in columns.items()
    }
    cross_slice_cols = {
        name: F.when(
            F.col(boundary_col), offset_fn(source).over(boundary_window)
        ).otherwise(F.col(name))
        for name, source in columns.items()
    }
    return (
        rows.withColumn("_slice", ordering.slice)
        .withColumns(boundary_flags | within_slice_cols)
        # A group's slice boundary rows share one window partition (null `_lane`); the rest stay partitioned by slice.
        .withColumn("_lane", F.expr("IF(_is_first OR _is_last, NULL, _slice)"))
        .withColumns(cross_slice_cols)
        .drop("_slice", "_lane", *boundary_flags)
    )


def merge_adjacent(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    continues: Callable[[WindowSpec], Column],
    merge: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each run of consecutive rows into one row, numbered by `run_no`. Groups must be of bounded size.

    `continues(window)` tests whether a row extends the preceding run; null is treated as false. Each
    `merge` column is combined with its aggregate function and keeps its name.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        rows.withColumn("_starts_run", ~continues(group_window).eqNullSafe(True))
        .withColumn("run_no", F.count_if("_starts_run").over(running_window))
        .groupBy(*keys, "run_no")
        .agg(*(aggregate(name).alias(name) for name, aggregate in merge.items()))
    )


def merge_runs(
    rows: DataFrame,
    ordering: Ordering,
    continues: Callable[[WindowSpec], Column],
    merge: Mapping[str, Aggregate],
    burst: Column | None = None,
) -> DataFrame:
    """Merge runs like `merge_adjacent`, but for groups of any size and without run numbers.

    Runs are merged first within slices and then across slice boundaries, so the order and `continues`
    may reference only `merge` columns, and the aggregates must give the same result when applied in stages.
    Time slices cannot split a burst of rows with the same timestamp. For such data, pass a finer-grained
    `burst` key to merge runs within each burst first.
    """

    def continues_across_slices(window: WindowSpec) -> Column:
        return continues(window) & (F.lag("_slice").over(window) != F.col("_slice"))

    if burst is not None:
        burst_rows = rows.withColumn("_burst", burst)
        rows = merge_adjacent(
            burst_rows, [*ordering.keys, "_burst"], ordering.order, continues, merge
        )
    slice_keys = [*ordering.keys, "_slice"]
    partial_runs = merge_adjacent(
        rows.withColumn("_slice", ordering.slice),
        slice_keys,
        ordering.order,
        continues,
        merge,
    )
    is_interior = F.col("run_no").between(
        2, F.max("run_no").over(Window.partitionBy(*slice_keys)) - 1
    )
    keyed_runs = partial_runs.withColumn("_lane", F.when(is_interior, F.col("_slice")))
    runs = merge_adjacent(
        keyed_runs,
        [*ordering.keys, "_lane"],
        ordering.order,
        continues_across_slices,
        merge,
    )
    return runs.drop("_lane", "run_no")


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    valid_from: str,
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from` at or before its `time_col`.

    Ties on `valid_from` are broken by the greatest remaining column values, compared left to right.
    Unmatched rows are kept, with nulls. Versions are looked up once per distinct key and timestamp,
    so the cost stays linear even if one key has most of the rows and most of the versions.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, valid_from)]
    changes = versions.select(
        *keys,
        F.col(valid_from).alias(time_col),
        F.struct(valid_from, *value_cols).alias("_version"),
    )
    lookup_times = rows.select(*keys, time_col).dropna()
    timeline = (
        changes.unionByName(lookup_times, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.max("_version").alias("_version"))
    )
    effective_versions = with_running_aggregates(
        timeline,
        Ordering.by_time(keys, time_col),
        _in_force=RunningAggregate.max("_version"),
    )
    return rows.join(effective_versions, [*keys, time_col], "left").select(
        *rows.columns, "_in_force.*"
    )
