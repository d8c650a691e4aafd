"""Assign rows to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing: every child scores ln(u) / weight, where u is derived from a
hash of the row's key and the child's name, and the highest score is selected (Weil et al., "CRUSH", 2006,
with exponential draws). Selection probability is proportional to the total weight of the child's shards.
Scores are independent of siblings, so at every level a row moves only into or out of a subtree whose
weight has changed.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import hash_to_uniform
from tickloom.llm.numbering import numbered

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
_ROOT = "root"


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int,
    shards_per_rack: int = SHARDS_PER_RACK,
    racks_per_region: int = RACKS_PER_REGION,
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions sequentially.

    When all regions are full, the next shard starts a new region, so rows move only to that shard.
    Adding a shard to an existing region also moves rows to the other shards in that region.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(n_shards)]
    return [
        Shard(shard_id, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_id, rack in enumerate(racks)
    ]


def compute_shard_id(key: Column | str, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for `key`. All null keys map to the same shard."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique.")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    levels = [defaultdict(Counter) for _ in ("region", "rack", "shard")]
    for shard in sorted(tree, key=lambda shard: shard.number):
        path = [
            _ROOT,
            json.dumps([shard.region]),
            json.dumps([shard.region, shard.rack]),
            str(shard.number),
        ]
        for level, parent, child in zip(levels, path, path[1:]):
            level[parent][child] += shard.weight

    key_hash = F.xxhash64(key, F.lit(seed))
    node = F.lit(_ROOT)

    def score_child(child: Column) -> Column:
        return F.struct(
            F.log(hash_to_uniform(key_hash, child.key)) / child.value,
            child.key.alias("node"),
        )

    for level in levels:
        weights = json.dumps({parent: +children for parent, children in level.items()})
        children = F.from_json(F.lit(weights), "MAP<STRING, MAP<STRING, DOUBLE>>")[node]
        node = F.array_max(F.transform(F.map_entries(children), score_child))["node"]
    return node.cast("int")


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, a consecutive zero-based index within the shard in deterministic pseudorandom order.

    Only `key` is read, so texts may be null, empty or of any length. Every row is assigned: rows with
    equal keys, including null, share a shard and get adjacent slots in unspecified order. To colocate
    duplicates, use a digest of the text as the key. Existing `shard` and `slot` columns are overwritten,
    and all others are preserved. Empty input returns no rows.
    """
    sharded_df = df.withColumn("shard", compute_shard_id(key, tree, seed))
    return numbered(
        sharded_df, "slot", [F.xxhash64(F.lit(seed), key), key], within="shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one new directory per shard. Multiple tasks can write to a shard, and file name order matches slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
