"""Test substring deduplication against a brute-force sliding window, and the index against naive string search."""

from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows
from tickloom.llm.repeats import EXCERPT_BYTES, remove_repeated_substrings
from tickloom.llm.reports import repeated_substrings
from tickloom.llm.run_index import RunIndex, TextBatch

STRINGS_STRATEGY = st.lists(
    st.tuples(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=30).map(bytes),
        st.integers(0, 2),
    )
)


def brute_force_remove_repeats(rows, length=50):
    seen = set()
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        removal_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + length] = b"\x01" * length
        seen.update(windows)
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], retained_bytes


def build_text_batch(strings):
    data = np.array(
        [list(string.ljust(30, b"a")) for string, _ in strings], np.uint8
    ).reshape(-1, 30)
    lengths, sections = (
        np.array([(len(string), section) for string, section in strings], np.int64)
        .reshape(-1, 2)
        .T
    )
    return TextBatch(data, lengths, sections)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(STRINGS_STRATEGY.filter(len), STRINGS_STRATEGY)
def test_matching_statistics_return_longest_match_lengths(texts, patterns):
    statistics = RunIndex(build_text_batch(texts)).matching_statistics(
        build_text_batch(patterns + texts)
    )
    for (pattern, section), match_lengths in zip(patterns + texts, statistics):
        section_texts = [
            text for text, text_section in texts if text_section == section
        ]
        for start in range(len(pattern)):
            ends = range(start + 1, len(pattern) + 1)
            assert match_lengths[start] == sum(
                any(pattern[start:end] in text for text in section_texts)
                for end in ends
            )


def test_duplicate_texts_do_not_increase_run_count():
    text = (generate_text(0, 10).encode()[:30], 0)
    assert (
        RunIndex(build_text_batch([text] * 500)).n_runs
        == RunIndex(build_text_batch([text])).n_runs
    )


def test_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_remove_repeats(
            read_sample_rows("documents", "doc_id", "text")
        )
    ]
    assert_same_rows(repeated_substrings(spark, get_sample_dir()), expected)


def test_handles_edge_case_rows_and_repeat_boundaries(spark):
    passage = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=200))
    excerpt_boundary_text = (
        generate_text(3, 25_000)
        .encode()[EXCERPT_BYTES - 40 : EXCERPT_BYTES + 40]
        .decode(errors="ignore")
    )
    rows = [
        *make_edge_case_rows(),
        (1, f"{passage} {passage}"),
        (2, f"<{passage[:49]}>{passage[60:110]}|{passage[120:171]}"),
        (3, passage[100:150] + passage[:50]),
        (4, "x" * 30),
        (5, "x" * 30),
        (6, "x" * 300),
        (7, "y" + "x" * 51),
        (8, f"é{passage.upper()}é"),
        (9, f"ũ{passage.upper()}è"),
        (10, "\x00" * 60),
        (11, "\x00" * 55),
        (2000, excerpt_boundary_text),
        (2001, generate_text(3, 25_000)[7:]),
    ]
    assert_same_rows(
        remove_repeated_substrings(create_documents_df(spark, rows)),
        brute_force_remove_repeats(rows),
    )


@pytest.mark.parametrize(
    ("length", "crowded", "fan_out"), [(8, 3, 1000), (50, 3, 5), (21, 10_000, 1000)]
)
def test_skew_handling_and_fan_out_preserve_results_on_repetitive_text(
    spark, length, crowded, fan_out
):
    rng = Random(length)
    fragments = ["".join(rng.choices("ab", k=rng.randint(1, length))) for _ in range(6)]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=12)))
        for doc_id in rng.sample(range(1000), 150)
    ]
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), length, 20_000, crowded, fan_out
    )
    assert_same_rows(result, brute_force_remove_repeats(rows, length))


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(create_documents_df(spark, []), 7)
