"""Readers for a deployment's tables, each stored as `NAME.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_history")


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from `path` using the schema of `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file at `path`, or all existing and new files under it if it is a directory."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
