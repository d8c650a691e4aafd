"""Exploratory analysis of API responses that have no declared schema."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json_values import is_json
from tickloom.operators.cells import explode_table_cells, parse_table_rows
from tickloom.operators.inference import (
    infer_columns,
    explode_json_records,
    build_typed_table,
)
from tickloom.operators.paths import JsonPath, extract_paths
from tickloom.sinks.console import format_table
from tickloom.sources.http import OK
from tickloom.sources.tables import read_table
from tickloom.workspace import new_scratch_path, spread

RESPONSE_PATHS = {
    "first_symbol": JsonPath("$[0].symbol"),
    "first_price": JsonPath("$[0].price", "double"),
    "first_venue": JsonPath("$[0].venue.code"),
    "partner_price": JsonPath("$.data[0].last.px"),
    "error_code": JsonPath("$.error.code", "bigint"),
    "error_message": JsonPath("$.error.message"),
    "symbols": JsonPath("$[*].symbol"),
}


def write_inferred_table(responses: DataFrame, path: str) -> DataFrame:
    """Write records from successful responses to `path` with an inferred schema, and return the column profile."""
    records = explode_json_records(
        spread(responses.filter(F.col("status") == OK).select("body")), "body"
    )
    columns = infer_columns(records)
    build_typed_table(records, columns).write.parquet(path)
    return columns


def extract_response_cells(responses: DataFrame) -> DataFrame:
    """Apply `explode_table_cells` to every successful response, keyed by `response_id`."""
    return explode_table_cells(
        responses.filter(F.col("status") == OK), "response_id", "body"
    )


def find_non_tabular_responses(responses: DataFrame) -> DataFrame:
    """Return the `response_id` and `reason` for every response that produces no table cells."""
    has_cells = F.exists(parse_table_rows("body"), lambda record: F.size(record) > 0)
    reason = (
        F.when(F.isnull("status"), "no answer")
        .when(F.col("status") != OK, F.format_string("status %d", "status"))
        .when(has_cells, None)
        .when(is_json("body"), "no array of objects with members")
        .otherwise("not JSON")
    )
    return responses.select("response_id", reason.alias("reason")).dropna()


def format_responses(responses: DataFrame) -> Iterator[str]:
    """Yield each response's printable table, or the reason it has none. Collects one partition at a time."""
    display_value = F.expr(
        "coalesce(string(number_value), text_value, nested_json, '')"
    )
    cells = extract_response_cells(responses).select(
        "response_id",
        "row_no",
        "column_no",
        "column_name",
        display_value.alias("shown"),
    )
    combined = cells.unionByName(
        find_non_tabular_responses(responses), allowMissingColumns=True
    )
    sorted_cells = combined.orderBy(
        "response_id", "row_no", "column_no"
    ).toLocalIterator()
    for response_id, response_cells in groupby(
        sorted_cells, lambda cell: cell.response_id
    ):
        rows = [
            list(row) for _, row in groupby(response_cells, lambda cell: cell.row_no)
        ]
        if reason := rows[0][0].reason:
            yield f"Answer {response_id} gives no table: {reason}"
        else:
            table = format_table(
                [cell.column_name for cell in rows[0]],
                ([cell.shown for cell in row] for row in rows),
            )
            yield f"Answer {response_id}\n{table}"


def show_answer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded response as table cells, preserving its original rows, columns and values."""
    return extract_response_cells(spread(read_table(spark, data_dir, "api_responses")))


def infer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns of the fetched snapshots, and report their types and completeness."""
    return write_inferred_table(
        read_table(spark, data_dir, "api_responses"),
        new_scratch_path(spark, "inferred"),
    )


def extract_path(
    spark: SparkSession, data_dir: str, paths: Mapping[str, JsonPath] = RESPONSE_PATHS
) -> DataFrame:
    """Extract the first quote, any error details and all symbols from each raw response."""
    responses = spread(read_table(spark, data_dir, "api_responses"))
    return extract_paths(responses, "body", paths, keep=["response_id"])
