"""Tests the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_df,
    compute_reference_components,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tickloom.llm import subspace_join
from tickloom.llm.reports import embedding_classes
from tickloom.llm.subspace_join import find_embedding_duplicates
from tickloom.llm.tiles import in_tiles, estimate_tile_rows


def create_embeddings_df(spark, rows, element_type=pa.float32()):
    df = create_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))
    return df.selectExpr(
        "*", "0 AS node", "0 AS digest", "0 AS kept", "int(NULL) AS label"
    )


def brute_force_clusters(rows, threshold=0.95):
    valid_rows = [
        row
        for row in rows
        if row[1] and None not in row[1] and any(row[1]) and np.isfinite(row[1]).all()
    ]
    edges = []
    for same_dim_rows in group_by_key(valid_rows, lambda row: len(row[1])).values():
        ids, vectors = zip(*same_dim_rows)
        unit_vectors = np.array(vectors, np.float32).astype(np.float64)
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        edges += [
            (ids[a], ids[b])
            for a, b in np.argwhere(
                np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            )
        ]
    degrees = Counter(node for edge in edges for node in edge)
    components = compute_reference_components((vec_id for vec_id, _ in rows), edges)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_report_matches_brute_force(spark):
    expected = brute_force_clusters(
        read_sample_rows("embeddings", "vec_id", "embedding")
    )
    assert_same_rows(embedding_classes(spark, get_sample_dir()), expected)


@pytest.mark.parametrize(
    ("threshold", "block_dims", "tile_rows"),
    [(0.95, 8, 10_000), (0.95, 16, 100), (0.99, 5, 300)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, threshold, block_dims, tile_rows
):
    rng, vectors = np.random.default_rng(0), []
    for dims, sizes in ((64, [300, *[4] * 100]), (19, [3] * 40), (2, [1] * 40)):
        for size in sizes:
            noise = rng.standard_normal((size, dims)) * math.sqrt(1 / threshold - 1)
            vectors += (
                (rng.standard_normal(dims) + noise) * rng.uniform(0.1, 9, (size, 1))
            ).tolist()
    vectors += vectors[:5] * 3
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    expected = brute_force_clusters(rows, threshold)
    assert 0.5 < np.mean([degree > 0 for _, degree, _, _ in expected]) < 0.95
    assert_same_rows(
        find_embedding_duplicates(
            create_embeddings_df(spark, rows), threshold, block_dims, tile_rows
        ),
        expected,
    )


def test_vectors_outside_quantization_range_match_brute_force(spark):
    # Align the vectors with the join's rotation axes so that one coordinate holds nearly all of each vector's norm.
    axes, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((64, 64)))
    noise = np.random.default_rng(1).standard_normal((240, 64)) * math.sqrt(
        (1 / 0.95 - 1) / 64
    )
    rows = list(
        enumerate((np.repeat([*axes[:6], *-axes[:6]], 20, axis=0) + noise).tolist())
    )
    expected = brute_force_clusters(rows)
    assert 3 < np.mean([degree for _, degree, _, _ in expected]) < 16
    assert_same_rows(
        find_embedding_duplicates(create_embeddings_df(spark, rows), seed=7), expected
    )


def test_full_vectors_are_shuffled_only_for_candidates(spark, monkeypatch):
    vectors = np.random.default_rng(2).standard_normal((500, 64))
    vectors[1] = vectors[0] + 0.01
    captured_dfs = []
    monkeypatch.setattr(
        subspace_join,
        "in_tiles",
        lambda df, *args: captured_dfs.append(df) or in_tiles(df, *args),
    )
    find_embedding_duplicates(create_embeddings_df(spark, enumerate(vectors.tolist())))
    codes_df, full_vectors_df = captured_dfs
    assert "vector" not in codes_df.columns
    assert_same_rows(full_vectors_df.select("node"), [(0,), (1,)])


def test_invalid_vectors_have_no_matches(spark):
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0],
        [3e38, 1e-40],
        [1.0],
    ]
    rows = list(enumerate(vectors * 2, start=-3))
    rows_with_edge_case_ids = [
        *rows,
        rows[6],
        (3, None),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    assert_same_rows(
        find_embedding_duplicates(create_embeddings_df(spark, rows_with_edge_case_ids)),
        brute_force_clusters(rows),
    )


def test_handles_extreme_doubles_and_empty_input(spark):
    extreme_df = create_embeddings_df(
        spark, [(1, [1e300, 1e300]), (2, [1e-300, 1e-300])], pa.float64()
    )
    assert_same_rows(
        find_embedding_duplicates(extreme_df), [(1, 1, 1, True), (2, 1, 1, False)]
    )
    assert find_embedding_duplicates(create_embeddings_df(spark, [])).isEmpty()


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2000, -1, id DIV 2) AS cell", "id % 2 = 0 AS is_probe"
    )
    tile_counts_df = in_tiles(
        df.selectExpr("*", "int(is_probe) AS probe"), "id", 100
    ).agg({"probe": "sum", "*": "count"})
    sizes = collect_rows(tile_counts_df.select("sum(probe)", "count(1)"))
    assert max(size for _, size in sizes) < 300
    assert (
        sum(n_probes * (size - n_probes) for n_probes, size in sizes)
        == 1000 * 1000 + 500
    )


def test_single_dense_cell_is_split_into_one_tile_per_shuffle_partition(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "25"})
    df = spark.range(1000).selectExpr("id", "0 AS cell", "id % 2 = 0 AS is_probe")
    assert in_tiles(df, "id", estimate_tile_rows(df)).count().count() == 25
