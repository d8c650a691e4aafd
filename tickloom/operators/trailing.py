"""Rolling statistics over a trailing time window, computed in linear time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND, time_slot
from tickloom.operators.lookups import lookup_join
from tickloom.operators.ordered import RunningAggregate
from tickloom.workspace import materialize

# Keys with more rows than this are hot keys, and their blocks are split into slices.
HOT_KEY_ROWS = 100_000
NUM_SLICES = 64
_PARTIAL_AGGREGATES = {
    "n": RunningAggregate.sum,
    "total": RunningAggregate.sum,
    "low": RunningAggregate.min,
    "high": RunningAggregate.max,
}


def compute_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
    crowded_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute `n`, `mean`, `low` and `high` over (time - window_seconds, time] for each distinct key and time.

    Spark's sliding frames re-aggregate the whole window for every row, which is quadratic for a hot key.
    Instead, time is split into window-sized blocks, so each window is the tail of one block plus the
    head of the next. Aligning the two blocks by offset turns both parts into running aggregates.
    A hot key's blocks are split into slices for separate tasks, and only the slice totals are combined.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    timestamp_stats = df.groupBy(*keys, time_col).agg(
        F.count(value_col).alias("n"),
        F.sum(value_col).alias("total"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    timestamp_stats = materialize(timestamp_stats, "moments")
    hot_keys = (
        timestamp_stats.groupBy(*keys).count().filter(F.col("count") > crowded_rows)
    )
    aligned = (
        lookup_join(timestamp_stats, hot_keys, keys, salt=[time_col], how="left")
        .withColumn("age", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "block": time_slot(time_col, window_seconds) + F.col("age"),
                "phase": F.pmod(F.unix_micros(time_col), window_micros),
            }
        )
        .withColumn(
            "slice",
            F.when(
                F.isnotnull("count"),
                F.floor(F.col("phase") / window_micros * NUM_SLICES),
            ).otherwise(0),
        )
    )

    def build_running_aggs(
        partition_cols: Sequence[str],
        order_col: str,
        tiebreakers: Sequence[str],
        frame_end: int,
    ) -> dict[str, Column]:
        """Build running aggregates, in ascending `order_col` for the head and descending for the tail."""
        frame = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        windows = {
            "head": frame.orderBy(order_col, *tiebreakers),
            "tail": frame.orderBy(F.desc(order_col), *tiebreakers),
        }
        return {
            name: spec.aggregate(name).over(windows[name.partition("_")[0]])
            for name, spec in specs.items()
        }

    specs = {
        f"{side}_{stat}": agg_factory(F.expr(f"IF(age = {age}, {stat}, NULL)"))
        for age, side in enumerate(("head", "tail"))
        for stat, agg_factory in _PARTIAL_AGGREGATES.items()
    }
    slice_keys = [*keys, "block", "slice"]
    agg_inputs = aligned.withColumns({name: spec.value for name, spec in specs.items()})
    hot_key_slices = agg_inputs.filter("count IS NOT NULL").groupBy(*slice_keys)
    carried_totals = (
        hot_key_slices.agg(
            *(spec.aggregate(name).alias(name) for name, spec in specs.items())
        )
        .withColumns(build_running_aggs([*keys, "block"], "slice", (), frame_end=-1))
        .select(*slice_keys, F.struct(*specs).alias("carry"))
    )
    # At equal phase the older row sorts second in both directions, which keeps the window's lower bound exclusive.
    slice_aggs = agg_inputs.withColumns(
        build_running_aggs(slice_keys, "phase", ["age"], frame_end=Window.currentRow)
    )
    return (
        slice_aggs.join(carried_totals, slice_keys, "left")
        .withColumns(
            {
                name: spec.merge(F.col("carry")[name], name)
                for name, spec in specs.items()
            }
        )
        .filter("age = 0")
        .selectExpr(
            *keys,
            time_col,
            "head_n + tail_n AS n",
            "(head_total + tail_total) / (head_n + tail_n) AS mean",
            "least(head_low, tail_low) AS low",
            "greatest(head_high, tail_high) AS high",
        )
    )
