"""Skew-tolerant joins to lookup tables with few rows per key, where one key may hold a third of the input."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.workspace import MAX_BROADCAST_ROWS, materialize

JoinType = Literal["inner", "left", "left_semi"]
# A hot key is split into salt buckets of about 1 / PARTS_PER_TASK of an average task's rows.
PARTS_PER_TASK = 8


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Broadcast join the narrow `lookup` table if its row count is small enough, otherwise use `salted_join`.

    Always uses a salted join if the session has broadcast joins disabled.
    """
    materialized_lookup = materialize(lookup, "lookup")
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and materialized_lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(materialized_lookup), list(keys), how)
    return salted_join(rows, materialized_lookup, keys, salt, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Run a shuffle join that spreads each hot key's rows across tasks by hashing the `salt` columns into buckets.

    Only lookup rows for hot keys are replicated, once per bucket. A key is hot if it exceeds one
    bucket's share of `rows`, so there are fewer hot keys than buckets and they can be broadcast.
    `rows` is scanned twice, the first time only for its join keys.
    """
    total_buckets = PARTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = materialize(
        rows.groupBy(*keys).agg(F.count("*").alias("_n")), "key-counts"
    )
    bucket_size = max((key_counts.agg(F.sum("_n")).first()[0] or 0) / total_buckets, 1)
    hot_keys = F.broadcast(
        key_counts.select(
            *keys, F.ceil(F.col("_n") / bucket_size).alias("_parts")
        ).filter("_parts > 1")
    )

    n_buckets = F.coalesce("_parts", F.lit(1))
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    bucket = F.when(has_null_key, F.xxhash64(*salt)).otherwise(
        F.pmod(F.xxhash64(*salt), n_buckets)
    )
    salted_rows = rows.join(hot_keys, list(keys), "left").withColumn("_part", bucket)
    replicated_lookup = lookup.join(hot_keys, list(keys), "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted_rows.drop("_parts")
        .join(replicated_lookup.drop("_parts"), [*keys, "_part"], how)
        .drop("_part")
    )
