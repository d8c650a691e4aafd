"""Schema inference for JSON arrays of records, using the full dataset rather than a sample."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import type_for_schema
from tickloom.functions.values import evaluate_once
from tickloom.operators.codec import with_json_value
from tickloom.workspace import materialize

# Beyond this limit, field names are data rather than schema, and the table would be too wide to plan.
MAX_COLUMNS = 50_000


def explode_json_records(df: DataFrame, json_col: str) -> DataFrame:
    """Explode `json_col` into one `record` map per object, skipping anything but JSON arrays of objects only."""
    elements = F.try_variant_get("payload", "$", "array<map<string, variant>>")
    objects = evaluate_once(
        elements,
        lambda parsed: F.when(
            F.forall(parsed, lambda element: element.isNotNull()), parsed
        ),
    )
    return with_json_value(df, json_col).select(F.explode(objects).alias("record"))


def infer_columns(records: DataFrame) -> DataFrame:
    """Return one row per field name with its `inferred_type` and its non-null and missing record counts.

    Integers mixed with other numbers widen to `double`. Other mixed types and all-null fields fall back to `string`.
    """
    fields = records.select(
        F.posexplode_outer("record").alias("place", "column_name", "value")
    )
    schema_counts = fields.groupBy(
        "column_name", F.schema_of_variant("value").alias("schema")
    ).agg(
        F.count("*").alias("n"),
        # Count each record once, at its first field. Empty records appear with a null column name.
        F.expr("count_if(coalesce(place, 0) = 0) AS n_records"),
    )
    type_counts = schema_counts.withColumn(
        "value_type", type_for_schema("schema")
    ).drop("schema")
    profile = materialize(
        type_counts.withColumn("n_values", F.expr("IF(value_type IS NULL, 0, n)")),
        "members",
    )
    n_records = profile.agg(F.sum("n_records")).scalar()
    types = F.collect_set("value_type")
    inferred_type = (
        F.when(F.array_size(types) == 1, F.get(types, 0))
        .when(F.sort_array(types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        profile.filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(inferred_type.alias("inferred_type"), F.sum("n_values").alias("n_values"))
        .withColumn("n_missing", n_records - F.col("n_values"))
    )


def build_typed_table(
    records: DataFrame, columns: DataFrame, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Build a table with one row per record and the `columns` from `infer_columns`. Nested values stay variants.

    Spark column names are case-insensitive, so the less frequent of `symbol` and `SYMBOL` gets a numeric suffix.
    If there are no fields, only the empty `record` column is returned. Raises `ValueError` if there are
    more than `max_columns` field names.
    """
    column_specs = (
        columns.orderBy(F.desc("n_values"), "column_name")
        .limit(max_columns + 1)
        .collect()
    )
    if len(column_specs) > max_columns:
        raise ValueError(
            f"The records have more than {max_columns} member names. Keep them as maps instead."
        )
    values = [
        _extract_typed_field(column.column_name, column.inferred_type)
        for column in column_specs
    ]
    names = _make_unique_names([column.column_name for column in column_specs])
    return records.select(*values).toDF(*names) if column_specs else records


def _extract_typed_field(name: str, inferred_type: str) -> Column:
    value = F.try_element_at("record", F.lit(name))
    if inferred_type in ("struct", "array"):
        return F.when(~F.is_variant_null(value), value)
    return value.cast(inferred_type)


def _make_unique_names(names: Sequence[str]) -> Iterator[str]:
    used_names = {""}
    for name in names:
        suffixes = count(2)
        candidate = name
        while candidate.lower() in used_names:
            candidate = f"{name}_{next(suffixes)}"
        used_names.add(candidate.lower())
        yield candidate
