"""Serialize rows to JSON payloads and deserialize arbitrary JSON payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_values import json_kind, parse_single_value
from tickloom.schemas import MESSAGE_ID_COLUMNS

DECODE_ERROR_KINDS = ("bad_utf8", "bad_json")
# By default Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def encode_objects(
    df: DataFrame, fields: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Encode each row's `fields` as a UTF-8 JSON object in `msg_value`, including nulls."""
    return df.select(*keep, _encode_payload(F.struct(*fields)))


def encode_arrays(
    df: DataFrame, fields: Sequence[str], by: Sequence[str], position: str
) -> DataFrame:
    """Encode each `by` group as a JSON array of objects ordered by `position`, dropping duplicate rows.

    Each group must fit in a single message, so `by` should identify a bounded unit such as a snapshot.
    """
    indexed_record = F.struct(position, F.struct(*fields).alias("record"))
    return df.groupBy(*by).agg(
        _encode_payload(F.sort_array(F.collect_set(indexed_record))["record"])
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys in variants, keeping the last value.

    Spark only exposes this as a session config that is read at execution time, so it is left enabled.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json_value(
    df: DataFrame, json_col: Column | str, output_col: str = "payload"
) -> DataFrame:
    """Add `output_col` with `json_col` parsed as a variant, or null if it is not exactly one JSON value."""
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn(output_col, F.get(parse_single_value(json_col, "VARIANT"), 0))


def decode_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Decode each message into a variant `payload` column and add its `json_kind`.

    A message without a payload has kind `no_value`. A malformed message fails the job if
    `strict`, and otherwise has kind `bad_utf8` or `bad_json` and a null `payload`. Values nested
    too deeply for a variant are replaced with `MAX_DEPTH_PLACEHOLDER`.
    """
    text = F.col("msg_value").cast("string")
    kind = (
        F.when(F.isnull("msg_value"), "no_value")
        .when(F.isnotnull("payload"), json_kind(text))
        .when(F.is_valid_utf8(text), "bad_json")
        .otherwise("bad_utf8")
    )
    decoded = with_json_value(messages, F.try_validate_utf8(text)).withColumn(
        "json_kind", kind
    )
    if not strict:
        return decoded
    error_msg = F.format_string(
        "Cannot decode topic %s, partition %d, offset %d: %s",
        *MESSAGE_ID_COLUMNS,
        "json_kind",
    )
    return decoded.filter(
        F.isnull(
            F.assert_true(~F.col("json_kind").isin(*DECODE_ERROR_KINDS), error_msg)
        )
    )


def _encode_payload(value: Column) -> Column:
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS).cast("binary").alias("msg_value")
