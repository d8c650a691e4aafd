"""Hamming distance search over 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into m partitions and assign them thresholds of at least -1 that sum to d - m + 1. Two
fingerprints within distance d are then within the threshold of at least one partition. This holds for
any such allocation, so dynamic programming selects the thresholds that minimise the expected number of
candidates for each fingerprint. A partition where the fingerprint's value is common can be skipped (-1)
in exchange for a larger search radius where it is rare. Grouping correlated bits increases this skew
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import mixed, slice_by_size, expand_counts
from tickloom.llm.tiles import in_tiles
from tickloom.operators.components import union_edges
from tickloom.shipping import pickle_module_by_value
from tickloom.workspace import materialize

pickle_module_by_value(__name__)

FINGERPRINT_BITS = 64
# Exact histograms are computed for partition segments of at most this many bits.
SEGMENT_BITS = 11
TILE_ROWS = 65_536
BATCH_ROWS = 1 << 20


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (`node`, `root`) edges spanning the connected components of fingerprints within `max_distance` bits.

    `nodes` is a materialized table of `node` and distinct `fingerprint`. Each task verifies its candidates
    and returns a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    n_nodes = nodes.count()
    search = plan_search(nodes, n_nodes, max_distance)
    n_rows = n_nodes * len(search.partitions)
    n_cells = max(
        4 * nodes.sparkSession.sparkContext.defaultParallelism, 2 * n_rows // tile_rows
    )
    keyed_df = nodes.mapInArrow(
        search.entries_and_probes,
        "node BIGINT, fingerprint BIGINT, key BIGINT, is_probe BOOLEAN",
    )
    tiles = in_tiles(
        materialize(keyed_df, "probes").withColumn(
            "cell", F.pmod("key", F.lit(n_cells))
        ),
        "node",
        tile_rows,
    )
    return tiles.applyInArrow(
        lambda tile: search.verify(tile), "node BIGINT, root BIGINT"
    )


def plan_search(nodes: DataFrame, n_nodes: int, max_distance: int) -> PigeonholeSearch:
    """Partition the bits and build their value histograms, in two passes over all fingerprints."""

    def compute_gram_matrix(fingerprints: np.ndarray) -> np.ndarray:
        signs = np.column_stack(
            [2.0 * _unpack_bits(fingerprints) - 1, np.ones(len(fingerprints))]
        )
        return (signs.T @ signs).ravel()

    moments = _aggregate_counts(
        nodes, compute_gram_matrix, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1) / max(n_nodes, 1)
    covariance = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    partitions = group_bits(
        covariance / np.outer(stddev, stddev),
        choose_partition_count(n_nodes, max_distance),
    )
    segments = [
        segment
        for partition in partitions
        for segment in _split_into_segments(partition)
    ]

    def compute_histograms(fingerprints: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(fingerprints)
        return np.concatenate(
            [
                np.bincount(
                    _extract_segment_values(bits, segment), minlength=1 << SEGMENT_BITS
                )
                for segment in segments
            ]
        )

    frequencies = _aggregate_counts(
        nodes, compute_histograms, len(segments) << SEGMENT_BITS
    ).reshape(len(segments), -1) / max(n_nodes, 1)
    distance_histograms = {
        segment: _sum_shares_by_distance(histogram, len(segment), max_distance)
        for segment, histogram in zip(segments, frequencies)
    }
    return PigeonholeSearch(max_distance, n_nodes, partitions, distance_histograms)


def choose_partition_count(n_nodes: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming random bits. Larger corpora need fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        level_counts = (
            len(levels)
            for levels in np.array_split(range(max_distance + 1), n_partitions)
        )
        n_probes = sum(
            math.comb(width, distance)
            for n_levels in level_counts
            for distance in range(n_levels)
        )
        return n_probes * (1 + n_nodes / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[tuple[int, ...]]:
    """Greedily group correlated bits into even partitions, seeding each from the most correlated unassigned pair."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    partitions = []
    for slots in np.array_split(range(len(correlation)), n_partitions):
        members = [
            unassigned.pop(
                int(
                    abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
                )
            )
        ]
        while len(members) < len(slots):
            members.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, members)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(tuple(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds[partition, row] with full recall, given costs[partition, row, threshold + 1].

    The sum of (threshold + 1) over all partitions must equal the maximum distance + 1, the last index of `costs`.
    """
    n_partitions, n_rows, n_levels = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(n_levels), (n_rows, n_levels))
    ]
    for partition_costs in costs[1:]:
        options = [
            partition_costs[:, : total + 1] + min_costs[:, total::-1]
            for total in range(n_levels)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    levels = np.empty((n_partitions, n_rows), np.int64)
    remaining = np.full(n_rows, n_levels - 1)
    for partition in reversed(range(n_partitions)):
        levels[partition] = choices[partition][np.arange(n_rows), remaining]
        remaining -= levels[partition]
    return levels - 1


@dataclass(frozen=True)
class PigeonholeSearch:
    """A Hamming search plan: the bit partitions and the statistics used to choose thresholds.

    `nearby[segment][value, k]` is the fraction of fingerprints at Hamming distance k from `value` in that segment.
    """

    max_distance: int
    n_nodes: int
    partitions: Sequence[tuple[int, ...]]
    nearby: dict[tuple[int, ...], np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(fingerprints)
        return allocate_thresholds(
            np.stack([self._costs(bits, partition) for partition in self.partitions])
        )

    def entries_and_probes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield an index entry per fingerprint and partition, plus a probe for each value within its threshold."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            for partition_index, (partition, thresholds) in enumerate(
                zip(self.partitions, self.thresholds(fingerprints))
            ):
                values = fingerprints & _generate_bitmasks(partition, len(partition))
                yield _build_keyed_batch(batch, values, partition_index, is_probe=False)
                for distance in range(thresholds.max(initial=-1) + 1):
                    flip_masks = _generate_bitmasks(partition, distance)
                    query_indices = np.flatnonzero(thresholds >= distance)
                    for chunk in slice_by_size(
                        np.full(len(query_indices), len(flip_masks)), BATCH_ROWS
                    ):
                        probes = (
                            values[query_indices[chunk], None] ^ flip_masks
                        ).ravel()
                        yield _build_keyed_batch(
                            batch.take(query_indices[chunk].repeat(len(flip_masks))),
                            probes,
                            partition_index,
                            is_probe=True,
                        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Join the tile's probes and entries on key, and return a spanning forest of pairs within `max_distance`."""
        keys = tile["key"].to_numpy()
        is_probe = tile["is_probe"].to_numpy()
        fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
        node_ids, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
        order = np.argsort(keys)
        roots = np.arange(len(node_ids))
        probes = order[is_probe[order]]
        entries = order[~is_probe[order]]
        low, high = (
            np.searchsorted(keys[entries], keys[probes], side)
            for side in ("left", "right")
        )
        for chunk in slice_by_size(high - low, BATCH_ROWS):
            probe_indices, entry_offsets = expand_counts(high[chunk] - low[chunk])
            left = probes[chunk][probe_indices]
            right = entries[low[chunk][probe_indices] + entry_offsets]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= self.max_distance
            )
            union_edges(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        return pa.table({"node": node_ids, "root": node_ids[roots]}).filter(
            node_ids != node_ids[roots]
        )

    def _costs(self, bits: np.ndarray, partition: tuple[int, ...]) -> np.ndarray:
        """Estimate probes plus candidates for each threshold from -1 up, assuming independent segments."""
        distances = range(self.max_distance + 1)
        distribution, *other_distributions = (
            self.nearby[segment][_extract_segment_values(bits, segment)]
            for segment in _split_into_segments(partition)
        )
        for other in other_distributions:
            distribution = np.column_stack(
                [
                    (distribution[:, : k + 1] * other[:, k::-1]).sum(axis=1)
                    for k in distances
                ]
            )
        costs = self.n_nodes * distribution + [
            float(math.comb(len(partition), k)) for k in distances
        ]
        return np.pad(np.cumsum(costs, axis=1), ((0, 0), (1, 0)))


def _aggregate_counts(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size count vectors returned by `count_fn` over all fingerprints."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy()).astype(np.int64)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    sums = (
        nodes.select("fingerprint")
        .mapInArrow(compute_partial_counts, "place BIGINT, n BIGINT")
        .groupBy("place")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _build_keyed_batch(
    batch: pa.RecordBatch, values: np.ndarray, partition_index: int, is_probe: bool
) -> pa.RecordBatch:
    keys = (mixed(values) + np.uint64(partition_index)).view(np.int64)
    flags = np.full(len(keys), is_probe)
    return pa.record_batch(
        {
            "node": batch["node"],
            "fingerprint": batch["fingerprint"],
            "key": keys,
            "is_probe": flags,
        }
    )


def _sum_shares_by_distance(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width, dtype=np.uint64)[:, None]
    return np.column_stack(
        [
            frequencies[values ^ _generate_bitmasks(range(width), k)].sum(axis=1)
            for k in range(max_distance + 1)
        ]
    )


def _generate_bitmasks(bits: Sequence[int], n_set: int) -> np.ndarray:
    """Return all bitmasks with exactly `n_set` of the given bits set."""
    return np.array(
        [
            sum(1 << bit for bit in combination)
            for combination in itertools.combinations(bits, n_set)
        ],
        np.uint64,
    )


def _split_into_segments(partition: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        partition[start : start + SEGMENT_BITS]
        for start in range(0, len(partition), SEGMENT_BITS)
    ]


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _extract_segment_values(bits: np.ndarray, segment: tuple[int, ...]) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))
