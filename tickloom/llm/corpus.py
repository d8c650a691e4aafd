"""Readers for the training-data tables, and the null and duplicate handling shared by all operators.

Operators identify documents by id, so rows with a null id are dropped and rows that share an id are
deduplicated, keeping the lexicographically greatest text. Null text is treated as an empty string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.folders import AtomicDirectory
from tickloom.sources.tables import table_path
from tickloom.workspace import broadcast_if_small

# A table below this size is usually a single row group, which can only be read by one task.
SMALL_TABLE_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across all cores if it is small. Results are unaffected."""
    documents = read_table(spark, data_dir, "documents")
    is_small = (
        AtomicDirectory(spark, table_path(data_dir, "documents")).size()
        < SMALL_TABLE_BYTES
    )
    return (
        documents.repartition(spark.sparkContext.defaultParallelism)
        if is_small
        else documents
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_col` for each non-null `key_col`.

    The key column is checked first, so full rows are shuffled only if there are duplicates.
    """
    valid_df = df.filter(F.col(key_col).isNotNull())
    if (
        valid_df.groupBy(key_col)
        .agg(F.count("*").alias("_n"))
        .filter("_n > 1")
        .isEmpty()
    ):
        return valid_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(order_col, F.to_json(row)))
    return valid_df.groupBy(key_col).agg(max_row.alias("_row")).select("_row.*")


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with unique ids and no nulls."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), coalesce_to_empty("text").alias("text")
    )
    return deduplicate_by_key(texts)


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is not in `excluded_ids`, preserving all columns."""
    filtered_df = deduplicate_by_key(documents).join(
        broadcast_if_small(excluded_ids.select("doc_id")), "doc_id", "left_anti"
    )
    return filtered_df.select(*map(column_named, documents.columns))


def coalesce_to_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as field access."""
    return F.col("`{}`".format(name.replace("`", "``")))


def unused_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex}"


def explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the `words` array with one row per `shingle`: `shingle_words` consecutive words joined by spaces.

    Duplicates are kept. An array shorter than `shingle_words` produces one shingle, or none if it is empty.
    """
    passthrough_cols = [name for name in df.columns if name != "words"]
    starts = F.expr(
        f"explode(IF(size(words) > 0, sequence(0, greatest(size(words) - {shingle_words:d}, 0)), NULL))"
    )
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("_start") + offset) for offset in range(shingle_words)),
    )
    return df.withColumn("_start", starts).select(
        *passthrough_cols, shingle.alias("shingle")
    )
