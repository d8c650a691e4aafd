"""Exact pair-finding algorithms. Candidate pruning is lossless and never relies on a size cap."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_running_aggregates,
)
from tickloom.workspace import materialize

TILE_ROWS = 256


def suffix_columns(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append `_suffix` to every column name not in `exclude`, to form one side of a self-join."""
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on `keys`, splitting keys that are skewed on both sides across many tasks.

    Adaptive query execution splits a join by input size, so it misses a small key with a large output.
    Each key's right rows are hashed into tiles of about `tile_rows`, and its left rows are replicated to every tile.
    """
    tile_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    tiled = right.join(tile_counts, list(keys)).withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), "_tiles")
    )
    replicated = left.join(tile_counts, list(keys)).withColumn(
        "_tile", F.expr("explode(sequence(0, _tiles - 1))")
    )
    join_keys = [*keys, "_tile"]
    return (
        replicated.drop("_tiles")
        .repartition(*join_keys)
        .join(tiled.drop("_tiles"), join_keys)
        .drop("_tile")
    )


def tiled_pairs(
    df: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of distinct rows within a key once, as structs `a` < `b` of the non-key columns.

    As in `tiled_join`, a skewed key is split across tasks, but a row is replicated only to its own and later tiles.
    """
    tile_counts = df.groupBy(*keys).agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    packed = df.select(*keys, F.struct(*df.drop(*keys).columns).alias("host")).join(
        tile_counts, list(keys)
    )
    tiled = packed.withColumn("tile", F.pmod(F.xxhash64("host"), "tiles"))
    replicated = tiled.selectExpr(
        *keys,
        "host AS guest",
        "tile AS home",
        "explode(sequence(tile, tiles - 1)) AS tile",
    )
    return (
        replicated.repartition(*keys, "tile")
        .join(tiled, [*keys, "tile"])
        .filter("home < tile OR guest < host")
        .selectExpr(*keys, "least(guest, host) AS a", "greatest(guest, host) AS b")
    )


def find_frequent_pairs(
    bitmaps: DataFrame,
    block_keys: Sequence[str],
    min_count: int,
    wide_block: int = TILE_ROWS,
) -> DataFrame:
    """Return item pairs that co-occur in at least `min_count` baskets: `item_a`, `item_b`, `n_both`, `n_a`, `n_b`.

    `bitmaps` has one row per `item` and block of up to 64 baskets, with basket membership in `bits`,
    so one bitwise AND counts a pair across the block. Infrequent items are dropped first. In wide blocks
    (more than `wide_block` items), only items that reach `min_count` in wide blocks alone generate candidates.
    Any other frequent pair also co-occurs in a narrow block, and its wide-block counts are looked up afterwards.
    """
    flagged = bitmaps.join(
        bitmaps.groupBy(*block_keys).agg((F.count("*") > wide_block).alias("wide")),
        list(block_keys),
    )
    item_counts = flagged.groupBy("item").agg(
        F.expr("sum(bit_count(bits)) AS n"),
        F.expr("sum(IF(wide, bit_count(bits), 0)) AS n_wide"),
    )
    is_candidate = ~F.col("wide") | (F.col("n_wide") >= min_count)
    frequent = flagged.join(
        item_counts.filter(F.col("n") >= min_count), "item"
    ).withColumn("proposes", is_candidate)
    frequent_items = materialize(frequent, "frequent-items")

    pair_cols = ["item_a", "item_b", "n_a", "n_b"]
    n_both = F.expr("sum(bit_count(bits_a & bits_b)) AS n_both")
    candidate_items = frequent_items.filter("proposes")
    wide_items = frequent_items.filter("wide").drop("n")
    candidates = (
        tiled_pairs(
            candidate_items.select(*block_keys, "item", "n", "bits"), block_keys
        )
        .selectExpr(
            *(
                f"{side}.{name} AS {name}_{side}"
                for name in ("item", "n", "bits")
                for side in "ab"
            )
        )
        .filter("(bits_a & bits_b) != 0")
        .groupBy(*pair_cols)
        .agg(n_both)
    )
    if not wide_items.filter("NOT proposes").isEmpty():
        candidates = materialize(candidates, "proposed-pairs")
        wide_counts = (
            _shared_blocks(candidates, wide_items, block_keys, quiet="a", other="b")
            .unionByName(
                _shared_blocks(
                    candidates, wide_items, block_keys, quiet="b", other="a"
                ).filter("proposes_a")
            )
            .groupBy(*pair_cols)
            .agg(n_both)
        )
        candidates = (
            candidates.unionByName(wide_counts)
            .groupBy(*pair_cols)
            .agg(F.sum("n_both").alias("n_both"))
        )
    return candidates.filter(F.col("n_both") >= min_count).select(
        "item_a", "item_b", "n_both", "n_a", "n_b"
    )


def _shared_blocks(
    pairs: DataFrame,
    wide_items: DataFrame,
    block_keys: Sequence[str],
    quiet: str,
    other: str,
) -> DataFrame:
    """Join pairs to the wide blocks containing both items, where side `quiet` was pruned from candidate generation."""
    pruned_items = suffix_columns(wide_items.filter("NOT proposes"), quiet, block_keys)
    return pairs.join(pruned_items, f"item_{quiet}").join(
        suffix_columns(wide_items, other, block_keys), [*block_keys, f"item_{other}"]
    )


def find_similar_sets(members: DataFrame, min_similarity: float) -> DataFrame:
    """Find all pairs of sets with Jaccard similarity of at least `min_similarity`, from distinct (`owner`, `item`) rows.

    Returns `owner_a` < `owner_b`, `n_shared`, `n_union` and `similarity`. Uses prefix filtering: with
    each set sorted by ascending item frequency, two similar sets must share an item in their prefixes
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Very common items
    therefore generate no candidates, and no similar pair is missed.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    numerator, denominator = (
        Fraction(min_similarity).limit_denominator(10_000).as_integer_ratio()
    )

    def meets_threshold(overlap: str, size_a: str, size_b: str) -> str:
        return f"{denominator + numerator} * {overlap} >= {numerator} * ({size_a} + {size_b})"

    with_frequency = members.join(
        members.groupBy("item").agg(F.count("*").alias("n_owners")), "item"
    )
    with_sort_keys = with_frequency.withColumns(
        {"rarity": -F.col("n_owners"), "lot": F.xxhash64("item")}
    )
    ordering = Ordering(
        ["owner"],
        ["rarity", "lot", "item"],
        F.expr("rarity * 64 + shiftright(lot, 58)"),
    )
    # `reach` counts an item and all more frequent items in its set: an upper bound on the overlap from that position.
    with_reach = with_running_aggregates(
        with_sort_keys, ordering, reach=RunningAggregate.count()
    )
    set_sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    ranked = materialize(
        with_reach.join(set_sizes, "owner").select("owner", "size", "item", "reach"),
        "ranked-items",
    )

    smaller_prefixes = suffix_columns(
        ranked.filter(meets_threshold("reach", "size", "size")), "a", ["item"]
    )
    larger_prefixes = suffix_columns(
        ranked.filter(meets_threshold("reach", "reach", "size")), "b", ["item"]
    )
    pair_cols = ["owner_a", "owner_b", "size_a", "size_b"]
    candidates = (
        tiled_join(larger_prefixes, smaller_prefixes, ["item"])
        .filter("size_a < size_b OR size_a = size_b AND owner_a < owner_b")
        .filter(meets_threshold("least(reach_a, reach_b)", "size_a", "size_b"))
        .select(*pair_cols)
        .distinct()
    )
    items = ranked.select("owner", "item")
    return (
        candidates.join(suffix_columns(items, "a", ["item"]), "owner_a")
        .join(suffix_columns(items, "b", ["item"]), ["owner_b", "item"])
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("n_shared"))
        .filter(meets_threshold("n_shared", "size_a", "size_b"))
        .selectExpr(
            "least(owner_a, owner_b) AS owner_a",
            "greatest(owner_a, owner_b) AS owner_b",
            "n_shared",
            "size_a + size_b - n_shared AS n_union",
            "n_shared / (size_a + size_b - n_shared) AS similarity",
        )
    )
