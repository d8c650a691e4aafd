"""Tests that shard assignment is proportional to weight and that topology changes move only the necessary rows."""

import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tickloom.llm.reports import shard_placement
from tickloom.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    compute_shard_id,
    write_shards,
)

N_KEYS = 100_000


def compute_shard_assignments(spark, *trees):
    return collect_rows(
        spark.range(N_KEYS).select(
            *(
                compute_shard_id("id", tree).alias(str(i))
                for i, tree in enumerate(trees)
            )
        )
    )


def assert_contiguous_slots(assignments):
    for shard_rows in group_by_key(
        assignments, lambda assignment: assignment[0]
    ).values():
        assert sorted(slot for _, slot in shard_rows) == list(range(len(shard_rows)))


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [
        Shard(0, "a", "x", 1),
        Shard(1, "a", "x", 3),
        Shard(5, "a", "y", 2),
        Shard(7, "b", "x", 4),
    ]
    counts = Counter(
        shard
        for shard, in compute_shard_assignments(
            spark, [*tree, Shard(8, "b", "x", 0), Shard(9, "c", "x", 0)]
        )
    )
    assert counts == pytest.approx(
        {shard.number: N_KEYS * shard.weight / 10 for shard in tree}, rel=0.04
    )


def test_adding_region_moves_rows_only_to_new_region(spark):
    moved = [
        after
        for before, after in compute_shard_assignments(
            spark, build_uniform_tree(16), build_uniform_tree(17)
        )
        if before != after
    ]
    assert set(moved) == {16} and len(moved) == pytest.approx(N_KEYS / 17, rel=0.05)


def test_increasing_shard_weight_moves_rows_only_into_enclosing_subtrees(spark):
    tree = build_uniform_tree(24)
    upweighted = [replace(tree[0], weight=3), *tree[1:]]
    rebalanced = [replace(tree[0], weight=1.5), replace(tree[1], weight=0.5), *tree[2:]]
    results = compute_shard_assignments(spark, tree, upweighted, rebalanced, tree[::-1])
    for before, after in {row[:2] for row in results if row[0] != row[1]}:
        assert after < (8 if before >= 8 else 4 if before >= 4 else 1)
    assert {row[0] // 4 for row in results if row[0] != row[2]} == {0}
    assert all(row[0] // 4 == row[2] // 4 and row[0] == row[3] for row in results)


def test_report_assigns_every_document_with_native_plan(spark, assert_native):
    rows = collect_rows(assert_native(shard_placement(spark, get_sample_dir())))
    texts = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert_contiguous_slots(row[4:6] for row in rows)
    assert {row[4] for row in rows} == set(range(16)) and all(
        row[6] in (row[4], 16) for row in rows
    )


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    documents_df = create_documents_df(
        spark, make_edge_case_rows() + [(doc_id, "x") for doc_id in range(200)]
    )
    assigned_df = assign_shards(documents_df, build_uniform_tree(3))
    assert_same_rows(assigned_df.drop("shard", "slot"), documents_df.drop("shard"))
    assert (
        assigned_df.select("doc_id", "shard").distinct().count()
        == documents_df.select("doc_id").distinct().count()
    )
    write_shards(assigned_df, f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read(["slot"])[0].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_slot_numbering_is_parallelized_for_skewed_shard(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assigned_df = assign_shards(
        spark.range(5000), [Shard(0, "a", "x", 9), Shard(1, "a", "x")], key="id"
    )
    assert len(assigned_df.inputFiles()) > 4
    assert_contiguous_slots(collect_rows(assigned_df.select("shard", "slot")))


def test_accepts_empty_input_and_rejects_invalid_trees(spark):
    assert assign_shards(
        create_documents_df(spark, []), build_uniform_tree(2)
    ).isEmpty()
    for tree in ([], build_uniform_tree(1) * 2, [Shard(0, "a", "x", -1)]):
        with pytest.raises(ValueError):
            compute_shard_id("id", tree)
