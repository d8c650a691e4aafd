"""Assign consecutive row numbers to tables and groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.corpus import unused_name
from tickloom.workspace import broadcast_if_small, materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the high bits.
_ROW_BITS = 33


def numbered(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    within: str | None = None,
) -> DataFrame:
    """Add a zero-based row number `output_col`, sorted by `order` and restarting for each value of `within`.

    The `within` column must not contain nulls. Each task sorts and counts one range partition, and only
    the counts are combined across partitions. `df` is scanned twice.
    """
    row_id_col, partition_col, group_col, offset_col = map(
        unused_name, ("place", "task", "group", "shift")
    )
    sort_keys = [within, *order] if within else order
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn(row_id_col, F.monotonically_increasing_id()), "numbered"
    ).withColumns(
        {
            partition_col: F.shiftright(row_id_col, _ROW_BITS),
            group_col: F.col(within) if within else F.isnull(row_id_col),
        }
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed_df.groupBy(partition_col, group_col)
        .agg(F.count("*").alias("n"), F.min(row_id_col).alias("first"))
        .select(
            partition_col,
            group_col,
            (F.zeroifnull(F.sum("n").over(preceding_window)) - F.col("first")).alias(
                offset_col
            ),
        )
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets), [partition_col, group_col])
    return joined_df.withColumn(output_col, F.col(row_id_col) + F.col(offset_col)).drop(
        row_id_col, partition_col, group_col, offset_col
    )
