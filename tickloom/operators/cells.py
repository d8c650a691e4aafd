"""Flatten JSON arrays of records to long format, treating each array as a separate table of cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.json_values import (
    STRING_LITERAL,
    json_kind_for_schema,
    parse_single_value,
)
from tickloom.functions.values import evaluate_once
from tickloom.operators.codec import allow_duplicate_json_keys

# Captures the text before the next NaN or infinity value outside a string literal, then the value itself.
_NON_FINITE = rf'\G((?:[^"NI-]++|{STRING_LITERAL}|-(?!I))*+)(NaN|-?Infinity)(?!\s*:)'


def parse_table_rows(json_col: Column | str, value_type: str = "STRING") -> Column:
    """Parse a JSON array of objects into maps, keeping fields as written. Return null for any other input."""
    elements = F.get(
        parse_single_value(json_col, f"ARRAY<MAP<STRING, {value_type}>>"), 0
    )
    return evaluate_once(
        elements,
        lambda parsed: F.when(
            F.forall(parsed, lambda element: element.isNotNull()), parsed
        ),
    )


def explode_table_cells(df: DataFrame, key: str, json_col: str) -> DataFrame:
    """Explode the table in `json_col` into one row per `key` and cell, without a declared schema.

    A table has a row per object and a column per field name, numbered from 0 in order of appearance.
    A cell has `row_no`, `column_no`, `column_name`, `cell_kind` (a JSON type, or `empty` if the field
    is missing or null) and one of `number_value`, `text_value` and `nested_json`. Duplicate fields keep
    the last value. The only shuffle is by `key`, so a task's data per table is bounded by one JSON document.
    """
    allow_duplicate_json_keys(df.sparkSession)
    # Spark serializes NaN and infinities as strings, so parse them as sentinel-prefixed strings and restore them later.
    sentinel = F.sha2(json_col, 256)
    escaped_json = F.regexp_replace(
        json_col, _NON_FINITE, F.format_string('$1"%s$2"', "mark")
    )
    restored_json = F.regexp_replace(
        F.to_json("value"), F.format_string('"%s([^"]+)"', "mark"), "$1"
    )
    fields = (
        df.select(
            key,
            json_col,
            F.when(F.col(json_col).rlike("NaN|Infinity"), sentinel).alias("mark"),
        )
        .withColumn(
            json_col, F.when(F.isnull("mark"), F.col(json_col)).otherwise(escaped_json)
        )
        # A generator keeps the optimizer from parsing once for the size and again for the records.
        .select(
            key,
            "mark",
            F.explode(F.array(parse_table_rows(json_col, "VARIANT"))).alias("records"),
        )
        .selectExpr(
            key,
            "mark",
            "size(records) AS n_rows",
            "posexplode(records) AS (own_row, record)",
        )
        .selectExpr(
            key,
            "mark",
            "n_rows",
            "own_row",
            "posexplode(record) AS (place, column_name, value)",
        )
        .withColumn("kind", json_kind_for_schema(F.schema_of_variant("value")))
        .withColumn(
            "is_marked",
            F.expr(
                "mark IS NOT NULL AND kind = 'string' AND startswith(string(value), mark)"
            ),
        )
        .withColumn(
            "cell",
            _build_cell(
                F.when(F.isnull("mark"), F.to_json("value")).otherwise(restored_json)
            ),
        )
        .select(key, "n_rows", "own_row", "place", "column_name", "cell")
    )
    column_window = Window.partitionBy(key, "column_name").orderBy("own_row", "place")
    # Each field produces its own cell, plus the empty cells up to its next occurrence in the same column.
    span_cols = {
        "first_seen": F.first(F.struct("own_row", "place")).over(column_window),
        "first_row": F.when(F.row_number().over(column_window) == 1, 0).otherwise(
            F.col("own_row")
        ),
        "last_row": F.coalesce(F.lead("own_row").over(column_window), "n_rows") - 1,
    }
    return (
        fields.repartition(key)
        .withColumns(span_cols)
        .withColumn(
            "column_no",
            F.dense_rank().over(Window.partitionBy(key).orderBy("first_seen")) - 1,
        )
        .filter("first_row <= last_row")
        .withColumn("row_no", F.explode(F.sequence("first_row", "last_row")))
        .withColumn("cell", F.expr("IF(row_no = own_row, cell, NULL)"))
        .select(key, "row_no", "column_no", "column_name", "cell.*")
        .fillna({"cell_kind": "empty"})
    )


def _build_cell(nested_json: Column) -> Column:
    number_sql = "CASE WHEN is_marked THEN double(replace(string(value), mark)) WHEN kind = 'number' THEN double(value) END"
    return F.struct(
        F.expr("IF(is_marked, 'number', nullif(kind, 'null'))").alias("cell_kind"),
        F.expr(number_sql).alias("number_value"),
        F.expr(
            "IF(kind IN ('string', 'boolean') AND NOT is_marked, string(value), NULL)"
        ).alias("text_value"),
        F.when(F.col("kind").isin("object", "array"), nested_json).alias("nested_json"),
    )
