"""Reports that run each training-data operator on a full table, replacing large outputs with digests.

`data_dir` contains the `documents`, `labels`, `benchmark` and `embeddings` tables as `NAME.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.chat import (
    parse_turns,
    build_examples_by_length,
    extract_trained_text,
)
from tickloom.llm.corpus import read_documents, read_table, select_valid_texts
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.licenses import find_licenses
from tickloom.llm.packing import tokenize_and_chunk, assign_length_buckets
from tickloom.llm.repeats import remove_repeated_substrings
from tickloom.llm.resampling import select_by_labels
from tickloom.llm.secret_scan import GENERIC_RULES, find_secrets
from tickloom.llm.sharding import assign_shards, build_uniform_tree, compute_shard_id
from tickloom.llm.simhash import find_simhash_duplicates
from tickloom.llm.subspace_join import find_embedding_duplicates
from tickloom.workspace import materialize

N_SHARDS = 16


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as 50-byte duplicates of earlier documents, and a digest of the remainder."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether it is sampled, targeting documents labelled high quality."""
    return select_by_labels(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's power-of-two chunks, with their assigned sequence and a checksum of their token ids."""
    chunks_df = tokenize_and_chunk(read_documents(spark, data_dir))
    return assign_length_buckets(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def chat_round_trip(conversations_df: DataFrame) -> DataFrame:
    """Report digests of the turns and trained text parsed from each conversation's examples, to check for data loss."""
    short_df, long_df = build_examples_by_length(conversations_df, keep_unanswered=True)
    return _compute_conversation_digests(short_df).union(
        _compute_conversation_digests(long_df)
    )


def _compute_conversation_digests(examples_df: DataFrame) -> DataFrame:
    parsed_df = examples_df.select(
        "conv_id",
        F.length("text").alias("n_chars"),
        F.struct("n_turns", extract_trained_text().alias("text")).alias("reply"),
        F.when(F.col("is_whole"), parse_turns("text")).alias("turns"),
    )
    transcript_sql = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return (
        parsed_df.groupBy("conv_id")
        .agg(
            F.expr("bigint(max(array_size(turns))) AS n_turns"),
            F.expr(f"max(sha2({transcript_sql}, 256)) AS turns_sha256"),
            F.expr("array_join(sort_array(collect_list(reply)).text, '') AS trained"),
            F.expr("sum(n_chars) AS formatted_chars"),
            F.expr("count(*) AS n_examples"),
        )
        .withColumns(
            {
                "loss_chars": F.length("trained").cast("bigint"),
                "loss_sha256": F.sha2("trained", 256),
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            "n_examples",
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the generic-rule matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("found", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    documents_df = read_documents(spark, data_dir)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule_no", "kind", "end"))
    )
    secrets_df = (
        find_secrets(documents_df).groupBy("doc_id").agg(sorted_spans.alias("found"))
    )
    doc_ids_df = documents_df.select(F.col("doc_id").cast("bigint")).dropna().distinct()
    return (
        doc_ids_df.join(secrets_df, "doc_id", "left")
        .withColumn("found", F.coalesce("found", F.array()))
        .select(
            "doc_id",
            *(count_secrets(rule.kind) for rule in GENERIC_RULES),
            F.sha2(
                format_spans(
                    F.filter("found", lambda span: span.rule_no < len(GENERIC_RULES))
                ),
                256,
            ).alias("base_sha256"),
            format_spans(F.col("found")).alias("spans"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination, with one row per document and matching benchmark item."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate links (cosine similarity >= 0.95) and its resulting cluster."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions (`base`) or declares. `score` is the fraction of words matched."""
    return (
        find_licenses(read_documents(spark, data_dir))
        .withColumn(
            "mentions", F.expr("filter(matches, match -> match.form = 'mention')")
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(mentions)) AS n_base",
            "array_min(mentions.start) AS first_word",
            "array_max(mentions.start) AS last_word",
            "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
            "n_matched / greatest(n_words, 1) AS score",
        )
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's id-based shard and slot with 16 shards, and its shard after scaling to 17."""
    texts_df = select_valid_texts(read_documents(spark, data_dir))
    sizes_df = texts_df.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    assignments_df = assign_shards(
        materialize(sizes_df, "sizes"), build_uniform_tree(N_SHARDS)
    )
    return assignments_df.withColumn(
        "grown_shard", compute_shard_id("doc_id", build_uniform_tree(N_SHARDS + 1))
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and its near-duplicate cluster (linked at Hamming distance <= 2)."""
    clusters_df = find_simhash_duplicates(read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
