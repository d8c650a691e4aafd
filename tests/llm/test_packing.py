"""Test that concatenated chunks exactly match the token ids from tokenizing the full text."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
    get_texts_by_id,
)
from tests.support.compare import assert_same_rows, collect_rows
from tickloom.llm.packing import tokenize_and_chunk, assign_length_buckets
from tickloom.llm.reports import packed_sequences
from tickloom.llm.tokens import BatchTokenizer, load_tokenizer_definition

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'a1.é£€あ",
    "  ",
    "\n\n",
    "'s",
    "'l",
    "word",
    "a,",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    definition = load_tokenizer_definition(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return BatchTokenizer(definition), Tokenizer.from_str(definition)


def brute_force_decompose(rows, max_tokens=2048):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    for doc_id, text in get_texts_by_id(rows).items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(max_tokens, 2 ** ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_word_caching_preserves_token_ids(tokenizers, texts):
    batch_tokenizer, reference_tokenizer = tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("max_tokens", [1, 16, 2048])
def test_edge_case_rows_split_into_power_of_two_chunks(spark, max_tokens):
    rows = make_edge_case_rows() if max_tokens > 1 else make_edge_case_rows()[:10]
    assert_same_rows(
        tokenize_and_chunk(create_documents_df(spark, rows), max_tokens=max_tokens),
        brute_force_decompose(rows, max_tokens),
    )


def test_each_chunk_fills_one_sequence_in_its_length_bucket(spark):
    rows = sorted(
        collect_rows(packed_sequences(spark, get_sample_dir())), key=lambda row: row[5]
    )
    chunks = brute_force_decompose(read_sample_rows("documents", "doc_id", "text"))
    assert_same_rows(
        (row[:5] for row in rows),
        ((*chunk[:3], zlib.crc32(chunk[4]), chunk[3]) for chunk in chunks),
    )
    assert [row[5:7] for row in rows] == [
        (sequence_id, 0) for sequence_id in range(len(rows))
    ]
    assert [2 ** row[7] for row in rows] == sorted(
        (row[2] for row in rows), reverse=True
    )


def test_invalid_utf8_empty_input_and_invalid_max_tokens(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert_same_rows(
        tokenize_and_chunk(invalid_utf8_df), brute_force_decompose([(1, "a�")])
    )
    assert assign_length_buckets(
        tokenize_and_chunk(create_documents_df(spark, []))
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(invalid_utf8_df, max_tokens=1000)
