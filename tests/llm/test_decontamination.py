"""Test sketch-based contamination search against a brute-force comparison of all document-item pairs."""

from random import Random

import pyarrow as pa
import pytest
import regex

from tests.llm.support import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    run_reference_sql,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.reports import benchmark_leaks


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string()).selectExpr(
        "*", "0 AS doc_id", "0 AS words"
    )


def extract_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_contamination(rows, items, threshold):
    shingles_by_doc = {
        doc_id: extract_shingles(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    return {
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for item_id, text in items
        if (item_shingles := extract_shingles(text))
        for doc_id, doc_shingles in shingles_by_doc.items()
        if len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    }


def test_sample_leaks_match_reference_sql(spark, assert_native):
    expected = run_reference_sql(benchmark_leaks)
    assert len(expected) > 5
    assert_same_rows(assert_native(benchmark_leaks(spark, get_sample_dir())), expected)


@pytest.mark.parametrize("threshold", [0.8, 0.3, 1.0])
def test_detects_partial_and_edited_copies(spark, threshold):
    rng = Random(2)
    items = [
        (item_id, generate_text(100 + item_id, rng.randint(5, 150)))
        for item_id in range(40)
    ]
    rows = make_edge_case_rows()
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        words[rng.randrange(len(words))] = rng.choice(["changed", words[0]])
        leaked_text = ",\n".join(
            words[: rng.randint(len(words) * 2 // 3, len(words))]
        ).upper()
        rows.append(
            (doc_id, f"{generate_text(doc_id + 500, 50)} {leaked_text}. {leaked_text}")
        )
    long_text_suffix = " ".join(generate_text(3, 25_000).split()[-14:])
    items += [
        (50, long_text_suffix),
        (None, long_text_suffix),
        items[0],
        (0, generate_text(4, 20)),
    ]
    items += [(51, None), (52, "..."), (53, "two words"), (54, "ka")]
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), threshold
    )
    assert_same_rows(result, brute_force_contamination(rows, items, threshold))


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    ).isEmpty()
