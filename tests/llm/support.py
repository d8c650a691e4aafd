"""Small corpora for the training-data tests. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import load_reference_sql

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "words start end data hash kept rank kind hits ids node item shard quality _n _row a.b".split()
_SYLLABLES = "ka lo mi ren tu sa vel on di pra é ñu zo ber wi".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, short, very long and duplicate texts, and null, boundary and duplicate ids."""
    return [
        (None, generate_text(1, 40)),
        (None, None),
        (-(2**63), generate_text(2, 30)),
        (2**63 - 1, generate_text(2, 30)),
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n"),
        (1004, "One"),
        (1005, "Two WORDS"),
        (1006, "ÀB İK \U0001f600\x00 x " * 9),
        (1007, generate_text(3, 25_000)),
        (1008, generate_text(4, 60)),
        (1008, generate_text(4, 60)),
        (1009, None),
        (1009, "a " + generate_text(5, 60)),
        (1009, "b " + generate_text(4, 60)),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows, adding a null column and `CONFLICTING_COLUMNS`."""
    df = create_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")),
    }
    return df.repartition(3).withColumns(extra_columns)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, column_types))


def write(
    directory: Path, name: str, rows: Iterable[tuple], **column_types: pa.DataType
) -> str:
    pq.write_table(_to_arrow_table(rows, column_types), directory / f"{name}.parquet")
    return str(directory)


def write_documents(spark: SparkSession, directory: Path, rows: Iterable[tuple]) -> str:
    create_documents_df(spark, rows).write.parquet(str(directory / "documents.parquet"))
    return str(directory)


def get_texts_by_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each non-null id to its maximum text, ordered by id. Null text is treated as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def get_sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_reference_sql(report: Callable, name: str | None = None) -> pa.Table:
    """Run a report's reference SQL against the sample tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{get_sample_dir()}/{table}.parquet").create_view(
                table
            )
        return pa.table(connection.sql(load_reference_sql(report, name)))


def compute_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def _to_arrow_table(
    rows: Iterable[tuple], column_types: dict[str, pa.DataType]
) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
