"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item inside a long document has near-zero Jaccard similarity with it, so the search uses
containment: the fraction of the item's shingles found in the document. As in Zhu et al., "LSH Ensemble",
2016, the indexed sets are partitioned by size, and each partition's sketch is tuned to its upper bound.

An item's sketch is its k lowest shingle hashes. A document's sketch is all of its hashes up to the maximum
in any item sketch, so it grows with the document and length does not reduce recall. A matching document
can miss only a bounded number of an item's shingles, and k exceeds that bound for the partition's largest
item. The sketches of a matching pair therefore always overlap, and there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import coalesce_to_empty, explode_shingles, select_valid_texts
from tickloom.operators.lookups import lookup_join
from tickloom.workspace import broadcast_if_small, materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# A matching document shares at least this many sketch hashes, so one common phrase does not produce a candidate.
EXTRA_HASHES = 3
# Broadcast up to this many hashes (with no other columns) to avoid shuffling the corpus's shingles.
MAX_BROADCAST_HASHES = 8_000_000
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find documents that contain at least `min_containment` of a benchmark item's distinct shingles.

    Returns `doc_id`, `item_id`, `n_shared`, the item's `n_shingles`, and `containment`, computed exactly from
    the shingles. Words are case-insensitive runs of letters and digits. A text with fewer than `shingle_words`
    words is a single shingle, so such an item only matches a document consisting of exactly those words.

    Null texts and texts without words never match, and long texts are not truncated. Items are keyed by
    their words, so their ids may be null or non-unique, and duplicate rows count once. Documents with a null
    id are dropped, and duplicate ids keep the lexicographically greatest text. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")
    numerator, denominator = (
        Fraction(min_containment).limit_denominator(10_000).as_integer_ratio()
    )

    def max_missing_sql(size_col: str) -> str:
        return f"(bigint({size_col}) * {denominator - numerator} DIV {denominator})"

    items = benchmark.select("item_id", _words()).withColumn(
        "item", F.unhex(F.sha2(F.array_join("words", " "), 256))
    )
    item_shingles = materialize(
        explode_shingles(items.select("item", "words"), shingle_words).distinct(),
        "item-shingles",
    )
    sketches = (
        item_shingles.groupBy("item")
        .agg(
            F.count("*").alias("n_shingles"),
            F.expr("sort_array(collect_set(xxhash64(shingle))) AS hashes"),
        )
        .withColumn("upper_size", F.expr("shiftleft(1L, int(ceil(log2(n_shingles))))"))
        .withColumn(
            "sketch",
            F.expr(
                f"slice(hashes, 1, {max_missing_sql('upper_size')} + {EXTRA_HASHES})"
            ),
        )
        .selectExpr(
            "item",
            "n_shingles",
            f"n_shingles - {max_missing_sql('n_shingles')} AS min_shared",
            f"size(sketch) - {max_missing_sql('n_shingles')} AS min_hits",
            "explode(sketch) AS hash",
        )
    )
    texts = select_valid_texts(documents)
    candidates = materialize(
        _candidates(texts, materialize(sketches, "sketches"), shingle_words),
        "candidates",
    )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id"
    )
    matched_shingles = explode_shingles(
        candidate_texts.select("doc_id", _words()), shingle_words
    ).join(
        broadcast_if_small(
            item_shingles.selectExpr("xxhash64(shingle) AS hash").distinct(),
            MAX_BROADCAST_HASHES,
        ),
        F.xxhash64("shingle") == F.col("hash"),
        "left_semi",
    )
    verified_pairs = (
        lookup_join(candidates, item_shingles, ["item"], salt=["doc_id"])
        .join(matched_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .filter("n_shared >= min_shared")
    )
    item_ids = items.select("item", "item_id").distinct()
    matches = lookup_join(
        materialize(verified_pairs, "verified"), item_ids, ["item"], salt=["doc_id"]
    )
    return matches.selectExpr(
        "doc_id",
        "item_id",
        "n_shared",
        "n_shingles",
        "n_shared / n_shingles AS containment",
    )


def _candidates(texts: DataFrame, sketches: DataFrame, shingle_words: int) -> DataFrame:
    """Return document-item pairs with enough sketch overlap and a document long enough to match the item."""
    max_hash = sketches.agg(F.max("hash")).first()[0]
    tokenized_texts = texts.select("doc_id", _words()).withColumn(
        "n_words", F.size("words")
    )
    hits = (
        explode_shingles(tokenized_texts, shingle_words)
        # The explode blocks predicate pushdown, so the filters below do not rehash every shingle.
        .select(
            "doc_id", "n_words", F.explode(F.array(F.xxhash64("shingle"))).alias("hash")
        )
        .filter(F.col("hash") <= F.lit(max_hash))
        .join(
            broadcast_if_small(
                sketches.select("hash").distinct(), MAX_BROADCAST_HASHES
            ),
            "hash",
            "left_semi",
        )
        .distinct()
    )
    return (
        lookup_join(materialize(hits, "hits"), sketches, ["hash"], salt=["doc_id"])
        .filter("n_words >= min_shared")
        .groupBy("doc_id", "item", "n_shingles", "min_shared", "min_hits")
        .agg(F.count("*").alias("n_hits"))
        .filter("n_hits >= min_hits")
        .drop("n_hits", "min_hits")
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(coalesce_to_empty("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")
