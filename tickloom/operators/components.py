"""Connected components by iterative graph contraction.

In each pass, every task contracts its local subgraph, and only nodes assigned different roots by
different tasks produce edges for the next pass. Each local component's root is chosen by random
rank, so the graph shrinks by a constant fraction per pass and even a long chain needs only
O(log n) passes (Boegeholz et al., "In-database connected component analysis", 2020).
Tasks are sized to a fixed number of edges, so passes use fewer tasks as the graph shrinks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookups import lookup_join
from tickloom.shipping import pickle_module_by_value
from tickloom.workspace import materialize

pickle_module_by_value(__name__)

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each `node` in the two-column `edges` with its `component` (minimum node id) and component `size`."""
    remaining_edges = materialize(edges.toDF("a", "b"), "edges")
    labels_by_pass = []
    while (n_tasks := math.ceil(2 * remaining_edges.count() / edges_in_memory)) > 1:
        symmetric_edges = remaining_edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        # Rebalancing co-locates a node's neighbours, but splits a high-degree node that would overload one task.
        partitioned_edges = (
            symmetric_edges.hint("rebalance", "a")
            .coalesce(n_tasks)
            .sortWithinPartitions("a")
        )
        local_roots = materialize(
            _find_local_components(
                partitioned_edges, len(labels_by_pass), edges_in_memory
            ),
            "merged-nodes",
        )
        pass_labels = local_roots.groupBy("node").agg(F.min("root").alias("label"))
        conflict_edges = (
            local_roots.join(pass_labels, "node")
            .filter("root != label")
            .selectExpr("root AS a", "label AS b")
        )
        remaining_edges = materialize(conflict_edges.distinct(), "remaining-edges")
        labels_by_pass.append(pass_labels)

    final_roots = _find_local_components(
        remaining_edges.coalesce(1), len(labels_by_pass), edges_in_memory
    )
    labels = materialize(final_roots.toDF("node", "label"), "labels")
    while labels_by_pass:
        label_mapping = labels.toDF("label", "final_label")
        resolved = lookup_join(
            labels_by_pass.pop(), label_mapping, ["label"], salt=["node"], how="left"
        )
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final_label, label) AS label"),
            "labels",
        )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["label"], salt=["node"]).drop("label")


def _find_local_components(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Return one (`node`, `root`) row for each batch of edges in which a node appears."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_roots, _buffer_batches(batches, edges_in_memory))

    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked_edges.mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            buffer.append(batch.slice(start, max_rows))
            n_rows += len(buffer[-1])
            if n_rows >= max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Index nodes by rank and map each to the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    rank_order = np.argsort(
        np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    )
    encoded = endpoints.take(rank_order).dictionary_encode()
    nodes = encoded.dictionary
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[rank_order] = encoded.indices.to_numpy()
    root = np.arange(len(nodes))
    union_edges(root, *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def union_edges(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Add edges to the union-find forest `root` in place, pointing each node at its component's minimum index."""
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root[:] = root[root]
