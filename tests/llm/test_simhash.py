"""Tests SimHash fingerprints against a majority-vote reference and pigeonhole Hamming search against brute force."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    create_documents_df,
    create_df,
    compute_reference_components,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    get_texts_by_id,
    write_documents,
)
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm.hamming import (
    allocate_thresholds,
    group_bits,
    find_hamming_edges,
    choose_partition_count,
    plan_search,
)
from tickloom.llm.reports import simhash_classes
from tickloom.llm.simhash import find_simhash_duplicates


def compute_reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    ids = list(fingerprints)
    values = np.array(list(fingerprints.values()), np.uint64)
    similar_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return compute_reference_components(
        ids, ((ids[a], ids[b]) for a, b in similar_pairs)
    )


def brute_force_simhash(rows):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text)
        for doc_id, text in get_texts_by_id(rows).items()
    }
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in cluster_fingerprints(fingerprints, 2).items()
    ]


def create_nodes_df(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return create_df(spark, enumerate(signed), node=pa.int64(), fingerprint=pa.int64())


def test_report_matches_brute_force(spark):
    assert_same_rows(
        simhash_classes(spark, get_sample_dir()),
        brute_force_simhash(read_sample_rows("documents", "doc_id", "text")),
    )


def test_edge_case_rows_and_many_near_duplicates_match_brute_force(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, f"{generate_text(9, 300)} {generate_text(doc_id, doc_id % 5)}")
            for doc_id in range(300)
        ),
    ]
    expected = brute_force_simhash(rows)
    assert len({row[1] for row in expected}) > 2 * len({row[2] for row in expected})
    assert_same_rows(
        simhash_classes(spark, write_documents(spark, tmp_path, rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(0, 10_000), (2, 200), (5, 10_000)]
)
def test_skewed_fingerprint_components_match_brute_force(
    spark, max_distance, tile_rows
):
    rng = Random(max_distance)
    fingerprints = [rng.getrandbits(rng.choice([14, 30, 64])) for _ in range(600)]
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = list(set(fingerprints))
    edges = collect_rows(
        find_hamming_edges(
            create_nodes_df(spark, fingerprints), max_distance, tile_rows
        )
    )
    assert compute_reference_components(
        range(len(fingerprints)), edges
    ) == cluster_fingerprints(dict(enumerate(fingerprints)), max_distance)


def test_skips_low_cardinality_bit_partition(spark):
    rng = Random(0)
    fingerprints = [
        rng.getrandbits(42) << 22 | rng.choice([0, 2**22 - 1]) for _ in range(2000)
    ]
    search_plan = plan_search(
        create_nodes_df(spark, fingerprints), len(fingerprints), 2
    )
    assert sorted(search_plan.partitions[0]) == list(range(22))
    thresholds = search_plan.thresholds(np.array(fingerprints, np.uint64))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.cumsum(
        np.random.default_rng(0).exponential(size=(4, 50, 6)) ** 3, axis=2
    )
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        valid_allocations = (
            levels for levels in product(range(6), repeat=4) if sum(levels) == 5
        )
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda levels: costs[range(4), row, levels].sum()
        )


def test_groups_correlated_bits_and_uses_fewer_partitions_for_large_corpora():
    group_ids = np.arange(12) % 3
    assert {
        tuple(sorted(bits))
        for bits in group_bits(-0.9 * (group_ids[:, None] == group_ids), 3)
    } == {tuple(range(start, 12, 3)) for start in range(3)}
    assert [choose_partition_count(n_nodes, 2) for n_nodes in (10**5, 10**10)] == [3, 2]
