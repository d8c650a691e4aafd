"""Parse message bytes into typed rows. Every step supports batch and streaming input without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom.functions.json_values import NO_SIZE_LIMITS
from tickloom.functions.values import evaluate_once, decode_utf8
from tickloom.schemas import QUOTE_SCHEMA

POSITION_COLUMN = "list_pos"


def decode_payload_text(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the `keep` columns and the UTF-8 decoded payload as `json_string`."""
    return messages.select(*keep, decode_utf8("msg_value").alias("json_string"))


def parse_json_lenient(json_col: Column | str, data_type: str) -> Column:
    """Parse the first JSON value in `json_col` as `data_type`, allowing single quotes, NaN and values of any size."""
    return F.from_json(json_col, data_type, NO_SIZE_LIMITS)


def parse_records(df: DataFrame, json_col: Column | str, schema: str) -> DataFrame:
    """Parse `json_col` as a JSON array of objects into `records`, with at least the fields in the DDL `schema`.

    Parsing is lenient. A single object becomes a one-element array; missing or mistyped fields are null;
    single quotes, NaN and trailing text are allowed. Malformed JSON, scalars and arrays containing
    anything other than objects and nulls produce a null array.

    Spark's parser tolerates some malformed content in requested fields, but none elsewhere. To give all
    jobs the same records, the text is always parsed with the quote schema and extra fields are parsed separately.
    """
    quotes = parse_json_lenient(json_col, f"ARRAY<STRUCT<{QUOTE_SCHEMA}>>")
    extra_schema = StructType(
        [field for field in _fields(schema) if field not in _fields(QUOTE_SCHEMA)]
    )
    if not extra_schema.fields:
        return df.withColumn("records", quotes)

    def merge_fields(quote: Column, extra: Column) -> Column:
        return F.struct(
            *(
                (extra if f in extra_schema.fields else quote)[f.name].alias(f.name)
                for f in _fields(schema)
            )
        )

    def add_extra_fields(extras: Column) -> Column:
        return F.transform(
            quotes,
            lambda quote, index: F.when(
                quote.isNotNull(), merge_fields(quote, F.get(extras, index))
            ),
        )

    return df.withColumn(
        "records",
        evaluate_once(
            parse_json_lenient(
                json_col, f"ARRAY<STRUCT<{_extend_quote_schema(extra_schema)}>>"
            ),
            add_extra_fields,
        ),
    )


def explode_records(
    df: DataFrame,
    array_col: Column | str = "records",
    keep: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, as `data`. `keep` may include `list_pos`, the 0-based position.

    A null or empty array produces no rows, or one row with a null position if `keep_empty` is set.
    """
    # A plain explode makes the optimizer add an "is not empty" filter that parses each payload twice more.
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias(POSITION_COLUMN, "data")
    )
    return (
        exploded if keep_empty else exploded.filter(F.isnotnull(POSITION_COLUMN))
    ).select(*keep, "data")


def flatten_records(
    df: DataFrame,
    struct_col: str = "data",
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flatten a struct's `fields` (default: all) into top-level columns. A nested `venue.code` becomes `venue_code`."""
    struct_type = df.schema[struct_col].dataType
    selected_fields = [struct_type[name] for name in fields or struct_type.names]
    return df.select(
        *keep, *_leaf_columns(F.col(struct_col), selected_fields, prefix="")
    )


def parse_message_records(
    messages: DataFrame, schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one flattened row per payload record, with the `keep` columns first. No records are filtered out."""
    parsed = parse_records(messages, decode_utf8("msg_value"), schema)
    field_names = [field.name for field in _fields(schema)]
    return flatten_records(
        explode_records(parsed, keep=keep), fields=field_names, keep=keep
    )


def parse_message_quotes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per quote in each snapshot message, with the `keep` columns first."""
    return parse_message_records(messages, QUOTE_SCHEMA, keep)


@cache
def _fields(schema: str) -> list[StructField]:
    return StructType.fromDDL(schema).fields


def _extend_quote_schema(extra_schema: StructType) -> str:
    """Return DDL for `extra_schema` plus the quote fields, so the parser tolerates the same malformed content in them."""
    return StructType(
        [
            *extra_schema,
            *(
                field
                for field in _fields(QUOTE_SCHEMA)
                if field.name not in extra_schema.names
            ),
        ]
    ).toDDL()


def _leaf_columns(
    parent: Column, fields: Sequence[StructField], prefix: str
) -> Iterator[Column]:
    for field in fields:
        if isinstance(field.dataType, StructType):
            yield from _leaf_columns(
                parent[field.name], field.dataType.fields, f"{prefix}{field.name}_"
            )
        else:
            yield parent[field.name].alias(prefix + field.name)
