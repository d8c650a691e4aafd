"""Group probes with the entries of their cell, salting skewed cells to keep group sizes bounded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.workspace import broadcast_if_small


def estimate_tile_rows(df: DataFrame) -> int:
    """Estimate the tile size that splits a cell holding all of the materialized `df` into one group per shuffle partition.

    This suits data concentrated in a few dense cells, and replicates each row at most about sqrt(partitions) times.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(df.count() / (2 * math.sqrt(n_partitions))), 1)


def in_tiles(df: DataFrame, id_col: str, tile_rows: int) -> GroupedData:
    """Group rows with `cell` and `is_probe` so that each probe-entry pair in a cell appears in exactly one group.

    Each side of a cell is hashed by `id_col` into tiles of about `tile_rows` rows, and a group holds one
    tile from each side. This spreads a skewed cell across many tasks. `df` is read twice.
    """
    skewed_cells = (
        df.groupBy("cell")
        .agg(
            F.expr(f"ceil(count_if(is_probe) / {tile_rows:d}) AS probe_tiles"),
            F.expr(f"ceil(count_if(NOT is_probe) / {tile_rows:d}) AS entry_tiles"),
        )
        .filter("probe_tiles > 1 OR entry_tiles > 1")
    )
    n_buckets = "IF(is_probe, probe_tiles, entry_tiles)"
    n_replicas = "IF(is_probe, entry_tiles, probe_tiles)"
    return (
        df.join(broadcast_if_small(skewed_cells), "cell", "left")
        .withColumn(
            "own", F.expr(f"pmod(xxhash64({id_col}), greatest({n_buckets}, 1))")
        )
        .withColumn(
            "other", F.expr(f"explode(sequence(0, greatest({n_replicas}, 1) - 1))")
        )
        .selectExpr(
            *df.columns,
            "IF(is_probe, own, other) AS probe_tile",
            "IF(is_probe, other, own) AS entry_tile",
        )
        .groupBy("cell", "probe_tile", "entry_tile")
    )
