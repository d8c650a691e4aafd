"""Find near-duplicate embeddings with a subspace similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A random rotation preserves this
distance and spreads it evenly over the coordinates. The coordinates are split into blocks, each with a
proportional share of the threshold, so a matching pair cannot exceed its share in every block. One
low-dimensional range join per block therefore yields candidates covering every match, which are then
verified against the original vectors.

Each range join uses a grid. A vector is indexed as an entry in its home cell, and probes that cell and
later cells within the search radius. Only a quantized code of one byte per rotated coordinate is shuffled
to those cells, and the radii allow for quantization error. The full vector is shuffled only to cells where
its code has a candidate. Each pair is handled by the first block that generates it, and tasks return
shortlists, counts and spanning trees, so the pairs of a near-duplicate cluster are never all materialized.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    split_at_offsets,
    build_struct_lists,
    mixed,
    get_text_buffers,
)
from tickloom.llm.corpus import deduplicate_by_key
from tickloom.llm.tiles import in_tiles, estimate_tile_rows
from tickloom.operators.components import connected_components, union_edges
from tickloom.operators.lookups import lookup_join
from tickloom.shipping import pickle_module_by_value
from tickloom.workspace import broadcast_if_small, materialize

pickle_module_by_value(__name__)

MIN_COSINE = 0.95
BLOCK_DIMS = 8
TILE_ROWS = 16_384
PROBE_BATCH_SIZE = 128
# Quantization range in standard deviations on either side of zero. Clipping outliers can only reduce distances.
_CODE_DEVIATIONS = 4
_CODE_MAX = 127
_CELL_ASSIGNMENT_SCHEMA = "cell STRUCT<dims BIGINT, block BIGINT, box BIGINT>, is_probe BOOLEAN, is_home BOOLEAN"


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    block_dims: int = BLOCK_DIMS,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link all (`vec_id`, `embedding`) rows whose double-precision cosine similarity is at least `min_cosine`.

    Returns each `vec_id` with `n_links` (the number of directly linked vectors), `component_id` (the minimum
    ID in its connected component) and `kept` (whether it is that ID). The other parameters affect only
    performance. Each task holds two tiles of `tile_rows` vectors, so lower it for very high-dimensional data.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Vectors of
    different lengths never match. Identical vectors are linked, and deduplicated before the search. Rows
    with a null ID are dropped, and duplicate IDs keep the greatest vector. Other columns are ignored.
    Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")
    vectors = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("bigint"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    hashed = vectors.withColumn(
        "digest", F.expr(f"IF({is_valid}, unhex(sha2(string(embedding), 256)), NULL)")
    )
    agg_exprs = map(
        F.expr,
        ("min(vec_id) AS node", "count(*) AS copies", "first(embedding) AS vector"),
    )
    deduplicated = materialize(
        hashed.filter("digest IS NOT NULL").groupBy("digest").agg(*agg_exprs),
        "distinct-vectors",
    )

    grid_dims = math.ceil(math.log2(max(deduplicated.count() / tile_rows, 2)))
    join = _SubspaceJoin(min_cosine, block_dims, grid_dims, seed)
    nodes = deduplicated.drop("digest")
    assignments = nodes.mapInArrow(
        join.place,
        f"node BIGINT, code BINARY, places ARRAY<STRUCT<{_CELL_ASSIGNMENT_SCHEMA}>>",
    )
    codes = in_tiles(
        materialize(assignments, "codes").selectExpr("node", "code", "inline(places)"),
        "node",
        tile_rows,
    )
    shortlist = codes.applyInArrow(
        lambda tile: join.shortlist(tile),
        f"node BIGINT, code BINARY, {_CELL_ASSIGNMENT_SCHEMA}",
    )
    shortlist = materialize(shortlist.distinct(), "shortlist")
    candidate_vectors = nodes.join(
        broadcast_if_small(shortlist.select("node").distinct()), "node"
    )
    tiles = in_tiles(
        candidate_vectors.join(shortlist, "node"),
        "node",
        min(tile_rows, estimate_tile_rows(shortlist)),
    )
    links = materialize(
        tiles.applyInArrow(
            lambda tile: join.link(tile), "node BIGINT, n BIGINT, root BIGINT"
        ),
        "links",
    )

    components = connected_components(
        links.filter("node != root").select("node", "root").distinct()
    )
    results = (
        deduplicated.join(
            links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left"
        )
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + zeroifnull(n) AS n",
            "coalesce(component, node) AS component",
        )
    )
    return (
        lookup_join(
            hashed, results.filter("n > 0"), ["digest"], salt=["vec_id"], how="left"
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


@dataclass(frozen=True)
class _SubspaceJoin:
    min_cosine: float
    block_dims: int
    grid_dims: int
    seed: int

    def place(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each `node` with its quantized `code` and `places`, its entry and probe cells in every block."""
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for dims in np.unique(lengths).tolist():
                sub_batch = batch.filter(lengths == dims)
                codes = self._codes(_to_scaled_matrix(sub_batch["vector"]))
                chunks = [
                    np.broadcast_arrays(rows, block, boxes, is_probe, is_home)
                    for block, (points, radius) in enumerate(self._blocks(codes))
                    for rows, boxes, is_probe, is_home in self._boxes(points, radius)
                ]
                rows, *fields = map(np.concatenate, zip(*chunks))
                block, box, is_probe, is_home = (
                    field[np.argsort(rows, kind="stable")] for field in fields
                )
                cell = pa.StructArray.from_arrays(
                    [np.full(len(box), dims), block, box], ["dims", "block", "box"]
                )
                assignments = build_struct_lists(
                    np.bincount(rows), cell=cell, is_probe=is_probe, is_home=is_home
                )
                packed_codes = split_at_offsets(
                    codes.ravel(), dims * np.arange(len(codes) + 1)
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        "node": sub_batch["node"],
                        "code": packed_codes,
                        "places": assignments,
                    }
                )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the probes and entries that appear in at least one candidate pair."""
        is_paired = np.zeros(len(tile), bool)
        for probes, entries, i, j in self._candidates(tile):
            is_paired[probes[i]] = is_paired[entries[j]] = True
        return tile.select(["node", "code", "cell", "is_probe", "is_home"]).filter(
            is_paired
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs and return each linked `node` with its link count and union-find `root`."""
        copies = tile["copies"].to_numpy()
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        sq_norms = _squared_norms(vectors)
        ids, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        n_links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))

        for probes, entries, i, j in self._candidates(tile):
            a, b = probes[i], entries[j]
            is_match = (
                _dot_products(vectors, probes, entries, i, j)
                / np.sqrt(sq_norms[a] * sq_norms[b])
                >= self.min_cosine
            )
            a, b = a[is_match], b[is_match]
            np.add.at(n_links, node_indices[a], copies[b])
            np.add.at(n_links, node_indices[b], copies[a])
            union_edges(root, node_indices[a], node_indices[b])
        return pa.table({"node": ids, "n": n_links, "root": ids[root]}).filter(
            n_links > 0
        )

    def _candidates(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the pairs that first match in this tile's block and whose full codes are also within range."""
        nodes, is_probe, is_home = (
            tile[name].to_numpy() for name in ("node", "is_probe", "is_home")
        )
        data, _ = get_text_buffers(tile["code"].combine_chunks())
        codes = data.view(np.int8).reshape(len(tile), -1).astype(np.float64)
        *previous_blocks, current_block = self._blocks(codes)[
            : tile["cell"][0]["block"].as_py() + 1
        ]
        dims = codes.shape[1]
        filters = [
            (codes, _squared_norms(codes), np.less_equal, self._radius(dims, dims))
        ]
        filters += [
            (points, _squared_norms(points), np.greater, radius)
            for points, radius in previous_blocks
        ]

        for probes, entries, i, j in _range_join(*current_block, is_probe):
            # Vectors with the same home cell probe each other, so keep one direction to avoid double counting.
            mask = ~is_home[probes][i] | (nodes[probes][i] < nodes[entries][j])
            for points, sq_norms, compare, radius in filters:
                i, j = i[mask], j[mask]
                sq_distances = (
                    sq_norms[probes[i]]
                    + sq_norms[entries[j]]
                    - 2 * _dot_products(points, probes, entries, i, j)
                )
                mask = compare(sq_distances, radius**2)
            yield probes, entries, i[mask], j[mask]

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors to int8, so that every task computes identical distances."""
        dims = vectors.shape[1]
        rotation, _ = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((dims, dims))
        )
        scaled = (
            vectors
            @ rotation.T
            * (_quantization_scale(dims) / np.sqrt(_squared_norms(vectors))[:, None])
        )
        return np.rint(scaled).clip(-_CODE_MAX, _CODE_MAX).astype(np.int8)

    def _blocks(self, codes: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Split codes into subspace blocks, each with its search radius."""
        dims = codes.shape[1]
        blocks = np.array_split(codes, math.ceil(dims / self.block_dims), axis=1)
        return [
            (points.astype(np.float64), self._radius(points.shape[1], dims))
            for points in blocks
        ]

    def _radius(self, n_axes: int, dims: int) -> float:
        """Return the search radius for `n_axes` of a code, allowing up to one step of rounding error per axis."""
        max_sq_distance = (2 - 2 * self.min_cosine) * n_axes / dims
        return (
            math.sqrt(max_sq_distance) * _quantization_scale(dims)
            + math.sqrt(n_axes)
            + 0.01
        )

    def _boxes(
        self, points: np.ndarray, radius: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool, bool]]:
        """Yield grid assignments as (row indices, box IDs, is_probe, is_home).

        A box is two radii wide, so only the nearer neighbour along each axis can be within range.
        """
        position = points[:, : self.grid_dims] / (2 * radius)
        home = np.floor(position).astype(np.int64)
        direction = np.where(position - home < 0.5, -1, 1)
        sq_margins = np.minimum(position - home, home + 1 - position) ** 2
        for is_probe in (False, True):
            yield np.arange(len(points)), _box_ids(home), is_probe, True
        for axis_mask in itertools.islice(
            itertools.product((0, 1), repeat=home.shape[1]), 1, None
        ):
            rows = np.flatnonzero(
                (direction[:, axis_mask.index(1)] > 0)
                & (sq_margins @ axis_mask <= 0.25 + 1e-9)
            )
            yield rows, _box_ids(home[rows] + direction[rows] * axis_mask), True, False


def _quantization_scale(dims: int) -> float:
    """Return the steps per unit length. A rotated coordinate has standard deviation 1 / sqrt(dims) and is at most 1."""
    return _CODE_MAX / min(_CODE_DEVIATIONS / math.sqrt(dims), 1)


def _range_join(
    points: np.ndarray, radius: float, is_probe: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sweep along the last axis, yielding probe batches, their nearby entries, and the pairs (i, j) within `radius`."""
    order = np.argsort(points[:, -1])
    probes = order[is_probe[order]]
    entries = order[~is_probe[order]]
    half_sq_norms = _squared_norms(points) / 2
    entry_coords = points[entries, -1]
    left = np.column_stack([points, np.ones(len(points))])
    right = np.column_stack([points, -half_sq_norms])[entries]
    for start in range(0, len(probes), PROBE_BATCH_SIZE):
        batch = probes[start : start + PROBE_BATCH_SIZE]
        low, high = np.searchsorted(
            entry_coords,
            [points[batch[0], -1] - radius, points[batch[-1], -1] + radius + 1],
        )
        matches = np.flatnonzero(
            left[batch] @ right[low:high].T
            >= half_sq_norms[batch, None] - math.floor(radius**2) / 2
        )
        if len(matches):
            yield batch, entries[low:high], *np.divmod(matches, high - low)


def _dot_products(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    i: np.ndarray,
    j: np.ndarray,
) -> np.ndarray:
    """Compute dot products of rows left[i] and right[j]. For dense pairs, one matrix multiplication is cheaper."""
    if len(i) * matrix.shape[1] > len(left) * len(right):
        return (matrix[left] @ matrix[right].T)[i, j]
    return np.einsum("ij,ij->i", matrix[left[i]], matrix[right[j]])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents, out=matrix)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def _box_ids(grid_coords: np.ndarray) -> np.ndarray:
    ids = np.zeros(len(grid_coords), np.uint64)
    for axis_coords in grid_coords.T:
        ids = mixed(~ids) + axis_coords.astype(np.uint64)
    return ids.view(np.int64)
