"""Pairwise correlations between the series in each group, computed in blocks.

A self-join would copy two full series into a row for every pair. Instead, each group's correlation
matrix is partitioned into blocks, a task receives only the series for its block's rows and columns,
and only qualifying pairs are emitted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_SIZE = 512
_VALUES_PER_CHUNK = 1 << 14


def find_correlated_pairs(
    series: DataFrame,
    min_steps: int,
    min_correlation: float | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the Pearson `correlation` of same-owner pairs `item_a` < `item_b` over their `n_steps` common steps.

    `series` has one row per `owner` and string `item`, with the item's series in the arrays `steps` and
    `values`. Pairs with fewer than `min_steps` common steps, or below `min_correlation` if set, are
    dropped. The correlation is null if either series is constant over the common steps.
    """

    def correlate(block: pa.Table) -> pa.Table:
        return _correlate_block(block.sort_by("item"), min_steps, min_correlation)

    band_counts = series.groupBy("owner").agg(
        F.ceil(F.count("*") / block_size).alias("n_bands")
    )
    return (
        series.join(band_counts, "owner")
        .withColumn("band", F.pmod(F.xxhash64("item"), "n_bands"))
        .withColumn("other_band", F.expr("explode(sequence(0, n_bands - 1))"))
        .withColumns(
            {
                "low_band": F.least("band", "other_band"),
                "high_band": F.greatest("band", "other_band"),
            }
        )
        # Repartition explicitly, or Spark would reuse the join's partitioning and process each owner in one task.
        .repartition("owner", "low_band", "high_band")
        .groupBy("owner", "low_band", "high_band")
        .applyInArrow(
            correlate, "item_a STRING, item_b STRING, n_steps INT, correlation DOUBLE"
        )
        .groupBy("item_a", "item_b", "n_steps")
        .agg(F.max("correlation").alias("correlation"))
    )


def _correlate_block(
    block: pa.Table, min_steps: int, min_correlation: float | None
) -> pa.Table:
    steps, columns = np.unique(
        pc.list_flatten(block["steps"]).to_numpy(), return_inverse=True
    )
    series = np.full((len(block), len(steps)), np.nan)
    series[pc.list_parent_indices(block["steps"]).to_numpy(), columns] = (
        pc.list_flatten(block["values"]).to_numpy()
    )

    a, b = np.nonzero(
        np.triu(
            block["other_band"].to_numpy()[:, None] == block["band"].to_numpy(), k=1
        )
    )
    n_steps = np.empty(len(a), np.int32)
    correlation = np.empty(len(a))
    for chunk in np.array_split(
        np.arange(len(a)), len(a) * len(steps) // _VALUES_PER_CHUNK + 1
    ):
        n_steps[chunk], correlation[chunk] = _pearson(
            series[a[chunk]], series[b[chunk]]
        )

    meets_thresholds = n_steps >= min_steps
    if min_correlation is not None:
        meets_thresholds &= correlation >= min_correlation
    pairs = {
        "item_a": block["item"].take(a[meets_thresholds]),
        "item_b": block["item"].take(b[meets_thresholds]),
        "n_steps": n_steps[meets_thresholds],
        "correlation": pa.array(
            correlation[meets_thresholds], mask=np.isnan(correlation[meets_thresholds])
        ),
    }
    return pa.table(pairs)


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise common step count and correlation of `left` and `right`, treating NaN as missing."""
    both_present = ~np.isnan(left) & ~np.isnan(right)
    n = both_present.sum(axis=1)

    def subtract_mean(values: np.ndarray) -> np.ndarray:
        # Shifting by a common step's value makes a constant series exactly zero, and its correlation 0 / 0.
        shifted = np.where(
            both_present,
            values
            - np.take_along_axis(values, both_present.argmax(axis=1)[:, None], axis=1),
            0,
        )
        return (shifted - (shifted.sum(axis=1) / n)[:, None]) * both_present

    with np.errstate(all="ignore"):
        x, y = subtract_mean(left), subtract_mean(right)
        return n, np.clip(
            (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
            -1,
            1,
        )
