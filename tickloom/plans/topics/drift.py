"""Schema drift detection: the JSON fields and types observed in each topic, and when they appeared."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json_values import (
    STRING_LITERAL,
    exceeds_depth,
    is_json,
    json_kind_for_schema,
)
from tickloom.operators.codec import with_json_value
from tickloom.schemas import MESSAGE_ID_COLUMNS
from tickloom.shipping import pickle_module_by_value
from tickloom.sources.brokers import open_stored_broker
from tickloom.workspace import spread

pickle_module_by_value(__name__)

# Quotes nest at most four levels deep. Each level adds a query plan step, so deeper payloads fall back to Python.
PLANNED_LEVELS = 6
_PATHS_PER_BATCH = 256
_TOKEN_PATTERN = re.compile(rf'{STRING_LITERAL}|[\[\]{{}}]|[^"\[\]{{}},: \t\r\n]+')
_SCHEMA_BY_FIRST_CHARACTER = {
    "{": "OBJECT",
    "[": "ARRAY",
    '"': "STRING",
    "t": "BOOLEAN",
    "f": "BOOLEAN",
    "n": "VOID",
}


def profile_payloads(
    messages: DataFrame, planned_levels: int = PLANNED_LEVELS
) -> DataFrame:
    """Return value counts, message counts and first and last seen times per topic, path and JSON type.

    Every payload that is exactly one JSON value is profiled, regardless of nesting depth.
    """
    metadata_cols = [*MESSAGE_ID_COLUMNS, "msg_timestamp"]
    texts = messages.select(
        *metadata_cols,
        F.try_validate_utf8(F.col("msg_value").cast("string")).alias("text"),
    )
    is_deep = exceeds_depth("text", planned_levels)
    shallow_paths = _flatten_levels(
        with_json_value(texts.filter(~is_deep), "text", "node").drop("text"),
        planned_levels,
    )
    deep_paths = texts.filter(F.when(is_deep, is_json("text"))).mapInArrow(
        _profile_deep_payloads, shallow_paths.schema
    )
    return (
        shallow_paths.union(deep_paths)
        .groupBy(
            *metadata_cols,
            "json_path",
            json_kind_for_schema("schema").alias("json_type"),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("topic", "json_path", "json_type")
        .agg(
            F.sum("n").alias("n_values"),
            F.count("*").alias("n_messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def _flatten_levels(roots: DataFrame, max_depth: int) -> DataFrame:
    """Flatten the variant `node` to one row per value, with its `json_path` and `schema`, in a single pass.

    Each step explodes a node into its children. Only the first child carries the accumulated ancestor entries.
    """
    metadata_cols = roots.drop("node").columns
    children = roots.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
    schema = "CASE WHEN pos IS NULL THEN schema_of_variant(node) WHEN key IS NULL THEN 'ARRAY' ELSE 'OBJECT' END"
    nodes = roots.selectExpr(
        "*",
        "'$' AS path",
        "CAST(array() AS ARRAY<STRUCT<json_path STRING, schema STRING>>) seen",
    )
    for _ in range(max_depth + 1):
        nodes = nodes.lateralJoin(children).selectExpr(
            *metadata_cols,
            "value AS node",
            "IF(pos IS NULL, NULL, path || coalesce('.' || key, '[]')) AS path",
            f"""CASE WHEN pos > 0 THEN array() WHEN node IS NULL THEN seen
                ELSE array_append(seen, struct(path AS json_path, {schema} AS schema)) END AS seen""",
        )
    return nodes.selectExpr(*metadata_cols, "inline(seen)", "1L AS n")


def _profile_deep_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, text in enumerate(batch["text"]):
            path_counts = count_paths(text.as_py())
            while chunk := list(islice(path_counts, _PATHS_PER_BATCH)):
                metadata = batch.drop_columns("text").take([row_index] * len(chunk))
                columns = [*metadata.columns, *map(pa.array, zip(*chunk))]
                yield pa.record_batch(
                    columns, names=[*metadata.column_names, "json_path", "schema", "n"]
                )


def count_paths(valid_json: str) -> Iterator[tuple[str, str, int]]:
    """Yield `(path, type, count)` for the values in a JSON string, breadth-first and without recursion."""
    level = [("$", _parse_json_tree(valid_json))]
    while level:
        counts = Counter(
            (path, _SCHEMA_BY_FIRST_CHARACTER.get(first_char, "DOUBLE"))
            for path, (first_char, _) in level
        )
        yield from ((*key, n) for key, n in counts.items())
        level = [
            (f"{path}.{name}" if first_char == "{" else f"{path}[]", child)
            for path, (first_char, children) in level
            for name, child in children.items()
        ]


def _parse_json_tree(valid_json: str) -> tuple[str, dict]:
    """Parse JSON into `(first character, children)` nodes, with children keyed by field name or array index."""
    stack, name = [("[", {})], None
    for token in _TOKEN_PATTERN.findall(valid_json):
        first_char, children = stack[-1]
        if token in ("]", "}"):
            stack.pop()
        elif first_char == "{" and name is None:
            # An unpaired surrogate, which JSON can escape but UTF-8 cannot encode, becomes "?" as it does in Spark.
            name = json.loads(token).encode(errors="replace").decode()
        else:
            children[len(children) if name is None else name] = node = (token[0], {})
            name = None
            if token in ("[", "{"):
                stack.append(node)
    return stack[0][1][0]


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in each topic, with its first and last seen times."""
    return profile_payloads(spread(open_stored_broker(spark, data_dir).scan()))
