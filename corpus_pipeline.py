"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Every stage takes (`spark`, `docs`, `sf_dir`), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages except the last preserve the schema of `docs`, regardless of column names.
Each stage drops rows with a null `doc_id`, deduplicates on `doc_id` by keeping the maximum text, treats
null text as empty, processes long text without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import read_documents, read_table, exclude_documents
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.packing import tokenize_and_chunk, assign_length_buckets
from tickloom.llm.resampling import select_by_labels
from tickloom.llm.secret_scan import redact_secrets
from tickloom.llm.simhash import find_simhash_duplicates
from tickloom.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled high quality. Blank texts are dropped first."""
    return exclude_documents(
        docs,
        select_by_labels(docs, read_table(spark, sf_dir, "labels")).filter("NOT kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Blank texts form a single cluster."""
    return exclude_documents(
        docs, find_simhash_duplicates(docs).filter("doc_id != component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Blank texts are kept."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. Documents without secrets are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its token `ids` and their checksum. Blank text still yields an EOS token."""
    return assign_length_buckets(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage for the next to read."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
