"""Recovery of intact quotes from truncated or corrupt snapshots, which a consumer drops entirely."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json_values import first_non_whitespace_char
from tickloom.operators.records import (
    explode_records,
    flatten_records,
    parse_records,
    decode_payload_text,
)
from tickloom.schemas import QUOTE_SCHEMA, QUOTES_TOPIC
from tickloom.shipping import pickle_module_by_value
from tickloom.sources.brokers import open_stored_broker
from tickloom.workspace import spread

pickle_module_by_value(__name__)

# Matches a complete quoted string, an unquoted word or number, or any other single non-whitespace character.
_TOKEN_PATTERN = re.compile(
    r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|[^"'\[\]{},: \t\r\n]++|[^ \t\r\n]""",
    re.DOTALL,
)
_DEPTH_DELTA = {"[": 1, "{": 1, "]": -1, "}": -1}


def leading_elements(text: str) -> Iterator[str]:
    """Yield the raw text of each array element until the array closes, the input ends or a comma is missing.

    Only strings and brackets are tracked. Validating each element as JSON is left to Spark.
    """
    depth, start, expect_comma = 0, 0, False
    for token in _TOKEN_PATTERN.finditer(text, text.index("[") + 1):
        if (
            token[0] in ('"', "'")
            or depth == 0
            and (token[0] in ("]", "}") or expect_comma != (token[0] == ","))
        ):
            return
        if expect_comma:
            expect_comma = False
            continue
        if depth == 0:
            start = token.start()
        depth += _DEPTH_DELTA.get(token[0], 0)
        if depth == 0:
            yield text[start : token.end()]
            expect_comma = True


def salvage_quotes(messages: DataFrame) -> DataFrame:
    """Recover the complete objects that precede the first malformed element in each array that fails to parse.

    Spark cannot split a truncated array, so a pandas UDF does that, for the rejected messages only.
    """

    @F.pandas_udf("ARRAY<STRING>")
    def split_elements(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(leading_elements(text)))

    id_cols = ["msg_partition", "msg_offset"]
    arrays = decode_payload_text(messages, id_cols).where(
        first_non_whitespace_char("json_string") == "["
    )
    rejected = parse_records(arrays, "json_string", QUOTE_SCHEMA).where(
        "records IS NULL"
    )
    is_malformed = "transform(elements, element -> from_json('[' || element || ']', 'ARRAY<STRING>') IS NULL)"
    valid_prefix = F.expr(
        f"slice(elements, 1, array_position(array_append({is_malformed}, true), true) - 1)"
    )
    record_keys = [*id_cols, "list_pos"]
    elements = explode_records(
        rejected.withColumn("elements", split_elements("json_string")),
        valid_prefix,
        record_keys,
    )
    quote = F.explode(F.from_json("data", f"ARRAY<STRUCT<{QUOTE_SCHEMA}>>"))
    return flatten_records(
        elements.where("data LIKE '{%'").withColumn("data", quote), keep=record_keys
    )


def salvage_rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the parseable quotes from the quote topic's malformed snapshots."""
    return salvage_quotes(
        spread(open_stored_broker(spark, data_dir).scan(QUOTES_TOPIC))
    )
