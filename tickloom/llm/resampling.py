"""Select high-quality documents by importance resampling.

Two bag-of-n-grams models over hashed features are fitted, one to the target text and one to the raw
corpus. A document's weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights
and taking the top k gives a weighted sample without replacement (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).

The features are unnormalized word unigrams and bigrams, plus word-shape n-grams of length one to three.
A shape encodes a word's character classes and whether it repeats the previous word. This captures all-caps
text, symbol runs and keyword stuffing in any language, even for words that are rare in both models.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    rebatch_by_bytes,
    sliding_uint64_windows,
    mixed,
    get_text_buffers,
    expand_counts,
    find_word_boundaries,
)
from tickloom.llm.corpus import select_valid_texts, hash_to_uniform
from tickloom.llm.numbering import numbered
from tickloom.operators.ordered import (
    Ordering,
    RunningAggregate,
    with_running_aggregates,
)
from tickloom.shipping import pickle_module_by_value
from tickloom.workspace import materialize

pickle_module_by_value(__name__)

FEATURE_BITS = 17
MAX_TARGET_DOCUMENTS = 200_000
# Additive smoothing: the pseudocount for each target bucket, scaled by relative size for the raw corpus.
PRIOR_COUNT = 64.0
BATCH_BYTES = 512 << 10

# Character classes that define a word's shape. Unlisted characters map to the first class to avoid language bias.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)


@dataclass(frozen=True)
class NgramModels:
    """Hashed feature counts for the `target` text and the `raw` corpus."""

    target: np.ndarray
    raw: np.ndarray

    def log_ratios(self, prior_count: float = PRIOR_COUNT) -> np.ndarray:
        """Return log p(target) - log p(raw) per feature, with equal uniform smoothing. Zero if the target is empty."""
        scale = self.target.sum() / max(self.raw.sum(), 1)
        return np.log(self.target + prior_count) - np.log(
            self.raw * scale + prior_count
        )


def select_by_labels(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Resample documents as in `resample`, using those with `quality` 1 in `labels_df` as the target.

    Uses the largest sample size that maximizes agreement with the labels. Null labels and labels with no
    matching document are ignored; if a document has several labels, the lowest is used. If no document
    has a positive label, there is no target distribution and all documents are kept.
    """
    texts = select_valid_texts(documents_df)
    valid_labels_df = (
        labels_df.join(texts, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.expr("min(quality) = 1 AS is_good"))
    )
    valid_labels_df = materialize(valid_labels_df.dropna(), "labels")
    models = _fit_ngram_models(
        texts, valid_labels_df.filter("is_good"), max_target_documents, FEATURE_BITS
    )
    ranked_df = _rank_by_sample_key(texts, models, seed)
    sample_size = (
        _find_best_sample_size(ranked_df, valid_labels_df)
        if models.target.any()
        else None
    )
    return ranked_df.withColumn(
        "kept", F.lit(True) if sample_size is None else F.col("rank") < sample_size
    )


def fit_models(
    documents_df: DataFrame,
    target_ids_df: DataFrame,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
    feature_bits: int = FEATURE_BITS,
) -> NgramModels:
    """Count features in a single pass, both for all documents and for those whose `doc_id` is in `target_ids_df`.

    Targets are downsampled to at most `max_target_documents` by a hash of their id.
    """
    return _fit_ngram_models(
        select_valid_texts(documents_df),
        target_ids_df,
        max_target_documents,
        feature_bits,
    )


def resample(
    documents_df: DataFrame, models: NgramModels, fraction: float, seed: int = 0
) -> DataFrame:
    """Return each `doc_id` with `log_weight`, `sample_key` (log weight plus noise), zero-based `rank` and `kept`.

    Keeps exactly `fraction` of the documents, rounded to the nearest count. The noise is derived from a
    hash of the id and `seed`, so retries are deterministic and identical texts get independent noise.
    Ties are broken by id.

    Null or blank texts get a log weight of negative infinity and rank last; long texts are not truncated.
    Rows with a null id are dropped, duplicate ids resolve to the lexicographically greatest text, and
    extra columns are ignored. Empty input produces an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1.")
    ranked_df = _rank_by_sample_key(select_valid_texts(documents_df), models, seed)
    return ranked_df.withColumn(
        "kept", F.col("rank") < round(fraction * ranked_df.count())
    )


def _fit_ngram_models(
    texts: DataFrame,
    target_ids_df: DataFrame,
    max_target_documents: int,
    feature_bits: int,
) -> NgramModels:
    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << feature_bits, np.int64)
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            rows, features = hashed_features(batch["text"], feature_bits)
            is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
            np.add.at(counts, (2 * features + is_target[rows]).ravel(), 1)
        target_counts = counts[1::2]
        raw_counts = counts[::2] + counts[1::2]
        seen = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {"feature": seen, "target": target_counts[seen], "raw": raw_counts[seen]}
        )

    sampled_ids_df = (
        target_ids_df.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_target_documents)
    )
    totals_df = (
        texts.join(
            F.broadcast(sampled_ids_df.withColumn("is_target", F.lit(True))),
            "doc_id",
            "left",
        )
        .mapInArrow(count_features, "feature BIGINT, target BIGINT, raw BIGINT")
        .groupBy("feature")
        .sum("target", "raw")
    )
    feature_ids, *sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    counts = np.zeros((2, 1 << feature_bits), np.int64)
    counts[:, feature_ids] = sums
    return NgramModels(*counts)


def _rank_by_sample_key(texts: DataFrame, models: NgramModels, seed: int) -> DataFrame:
    log_ratios = models.log_ratios()

    def compute_log_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            rows, features = hashed_features(
                batch["text"], len(log_ratios).bit_length() - 1
            )
            log_weights = np.bincount(
                rows, log_ratios[features].sum(axis=0), len(batch)
            )
            has_words = np.bincount(rows, minlength=len(batch)) > 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "log_weight": np.where(has_words, log_weights, -np.inf),
                }
            )

    gumbel_noise = -F.log(-F.log(hash_to_uniform("doc_id", F.lit(seed))))
    weights_df = texts.mapInArrow(
        compute_log_weights, "doc_id BIGINT, log_weight DOUBLE"
    )
    sample_keys_df = materialize(
        weights_df.withColumn("sample_key", F.col("log_weight") + gumbel_noise),
        "weights",
    )
    return numbered(sample_keys_df, "rank", [F.desc("sample_key"), "doc_id"])


def _find_best_sample_size(ranked_df: DataFrame, labels_df: DataFrame) -> int | None:
    """Return the exclusive rank cutoff maximizing positive minus negative labels, or None if keeping all is optimal."""
    labelled_df = ranked_df.join(labels_df, "doc_id").selectExpr(
        "rank", "IF(is_good, 1, -1) AS gain"
    )
    labelled_df = with_running_aggregates(
        labelled_df, Ordering.by_number([], "rank"), lead=RunningAggregate.sum("gain")
    )
    best_cutoff_expr = F.expr(
        "max(struct(lead - gain AS lead, rank)) FILTER (WHERE gain < 0)"
    )
    cutoff, total_gain = labelled_df.agg(best_cutoff_expr, F.sum("gain")).first()
    return cutoff.rank if cutoff is not None and cutoff.lead > total_gain else None


def hashed_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row index and the hashed features ending at it: unigram, bigram and shape 1- to 3-grams."""
    data, offsets = get_text_buffers(texts)
    starts, ends = find_word_boundaries(data > ord(" "), offsets)
    rows, word_positions = expand_counts(np.diff(np.searchsorted(starts, offsets)))

    def lag(values: np.ndarray, distance: int) -> np.ndarray:
        return np.roll(values, distance) * (word_positions >= distance)

    word_idx, chunk_idx = expand_counts((ends - starts + 7) >> 3)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    excess_bits = (8 * np.maximum(chunk_starts + 8 - ends[word_idx], 0)).astype(
        np.uint64
    )
    chunk_hashes = mixed(
        (sliding_uint64_windows(data)[chunk_starts] << excess_bits)
        + chunk_idx.astype(np.uint64)
    )
    word_hashes = np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))
    prev_hashes = lag(word_hashes, 1)

    shapes = np.bitwise_or.reduceat(
        _build_character_class_bits().take(data), starts
    ).astype(np.int64) << 1 | (word_hashes == prev_hashes)
    shape_bigrams = (lag(shapes, 1) + 1) << 9 | shapes
    shape_trigrams = (lag(shapes, 2) + 1) << 18 | shape_bigrams
    hashes = np.stack(
        [
            word_hashes,
            *map(
                mixed,
                (
                    prev_hashes * np.uint64(3) + word_hashes,
                    shapes,
                    shape_bigrams,
                    shape_trigrams,
                ),
            ),
        ]
    )
    return rows, (hashes >> np.uint64(64 - feature_bits)).astype(np.int64)


def _build_character_class_bits() -> np.ndarray:
    bits = np.zeros(256, np.uint8)
    bits[ord(" ") + 1 :] = 1
    for bit, characters in enumerate(CHARACTER_CLASSES):
        bits[list(characters.encode())] = 1 << bit
    return bits
