"""Build training sequences by power-of-two decomposition.

Each document is split according to the binary representation of its length, longest chunk first. Each
chunk is a complete sequence, bucketed by length, which avoids padding and cross-document attention
(Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import rebatch_by_bytes, split_at_offsets, sizes_to_offsets
from tickloom.llm.corpus import select_valid_texts
from tickloom.llm.numbering import numbered
from tickloom.llm.tokens import BatchTokenizer, load_tokenizer_definition
from tickloom.shipping import pickle_module_by_value
from tickloom.workspace import materialize

pickle_module_by_value(__name__)

MAX_TOKENS = 2048
END_OF_DOCUMENT = 1
BATCH_BYTES = 2 << 20
CHUNK_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = MAX_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append `eod_token_id`, and split it into chunks with power-of-two lengths.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids`
    (token ids encoded as little-endian uint32). The tokenizer file is read on the driver.

    A null or empty text produces the single chunk `[eod_token_id]`, invalid UTF-8 becomes U+FFFD, and a long
    text produces multiple chunks of `max_tokens`. Rows with a null id are dropped, and duplicate ids keep
    the lexicographically greatest text. Other columns are ignored, and empty input produces an empty result.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError("max_tokens must be a power of two.")
    tokenizer_definition = load_tokenizer_definition(tokenizer_path)
    bucket_lengths = max_tokens >> np.arange(max_tokens.bit_length())

    def chunk_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_definition)
            token_ids, offsets = tokenizer.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eod_token_id).astype(
                "<u4", copy=False
            )
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = doc_lengths[:, None] // bucket_lengths
            chunk_counts[:, 1:] &= 1
            row_indices, buckets = np.divmod(
                np.repeat(np.arange(chunk_counts.size), chunk_counts.ravel()),
                len(bucket_lengths),
            )
            chunk_offsets = sizes_to_offsets(bucket_lengths[buckets])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": chunk_offsets[:-1]
                    - sizes_to_offsets(doc_lengths)[row_indices],
                    "length": bucket_lengths[buckets],
                    "doc_tokens": doc_lengths[row_indices],
                    "ids": split_at_offsets(
                        token_ids, chunk_offsets * token_ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    return (
        select_valid_texts(documents)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(chunk_documents, CHUNK_SCHEMA)
    )


def assign_length_buckets(chunks: DataFrame, seed: int = 0) -> DataFrame:
    """Convert each chunk to a sequence by adding `bucket` (log2 of its length), `sequence_id` and `offset` 0.

    Ids are consecutive from the longest bucket to the shortest and deterministically shuffled within each
    bucket, so a data loader can read an equal-length batch as an id range. All input columns are preserved.
    """
    sort_keys = [
        F.desc("length"),
        F.xxhash64("doc_id", "start", F.lit(seed)),
        "doc_id",
        "start",
    ]
    materialized_chunks = materialize(chunks, "pieces")
    # Sort only the chunk keys, so the token ids are shuffled just once.
    sequence_ids = numbered(
        materialized_chunks.select("doc_id", "start", "length"),
        "sequence_id",
        sort_keys,
    ).drop("length")
    return materialized_chunks.join(
        sequence_ids.hint("shuffle_hash"), ["doc_id", "start"]
    ).withColumns(
        {"offset": F.lit(0).cast("bigint"), "bucket": F.bit_count(F.col("length") - 1)}
    )
