"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import explode_shingles, select_valid_texts
from tickloom.llm.hamming import find_hamming_edges
from tickloom.operators.components import connected_components
from tickloom.operators.lookups import lookup_join
from tickloom.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the minimum ID in its connected component.

    Fingerprints are linked when their Hamming distance is at most `max_distance`. Identical
    fingerprints are deduplicated before the search.

    Null and blank texts get fingerprint 0, which is matched like any other, and long texts are not
    truncated. Rows with a null ID are dropped, and duplicate IDs keep the greatest text. Other columns
    are ignored. Empty input returns no rows.
    """
    doc_fingerprints = materialize(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    nodes = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    components = connected_components(
        find_hamming_edges(nodes.drop("copies"), max_distance)
    )
    component_lookup = (
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, node) AS component")
    )
    doc_components = lookup_join(
        doc_fingerprints, component_lookup, ["fingerprint"], salt=["doc_id"], how="left"
    )
    return doc_components.selectExpr(
        "doc_id", "fingerprint", "coalesce(component, doc_id) AS component_id"
    )


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute a `fingerprint` per `doc_id` from the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted.
    """
    is_ascii = F.length("text") == F.octet_length("text")
    lowercase_text = F.when(is_ascii, F.lower("text")).otherwise(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    texts = select_valid_texts(documents)
    words = texts.select(
        "doc_id",
        F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    # Each sum packs two bit counts into its low and high halves. Texts have under 2^31 words, so neither overflows.
    bit_counts = [
        F.expr(f"sum(shiftright(hash, {bit}) & {1 << 32 | 1}) AS votes_{bit}")
        for bit in range(32)
    ]
    fingerprint_expr = " | ".join(
        f"shiftleft(bigint(2 * (shiftright(votes_{bit}, {offset}) & {(1 << 32) - 1}) > n), {offset + bit})"
        for offset in (0, 32)
        for bit in range(32)
    )
    doc_fingerprints = (
        explode_shingles(words, shingle_words)
        .select("doc_id", F.xxhash64("shingle").alias("hash"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n"), *bit_counts)
        .selectExpr("doc_id", f"{fingerprint_expr} AS fingerprint")
    )
    return (
        texts.select("doc_id")
        .join(doc_fingerprints, "doc_id", "left")
        .fillna({"fingerprint": 0})
    )
