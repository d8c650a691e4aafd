"""Column expressions for parsing and validating text that must be exactly one JSON value.

The dialect matches what Python clients read and write: unquoted NaN and Infinity are numbers and
duplicate keys are allowed, while single quotes and trailing text are errors. No single Spark
parser implements this dialect: `parse_json` rejects NaN, and `from_json` ignores trailing text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.values import evaluate_once

JSON_WHITESPACE = " \t\r\n"
# By default, the parser rejects deep nesting, long numbers and long strings.
NO_SIZE_LIMITS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
# Spark decodes values recursively. Anything nested deeper is validated, but decoded as `MAX_DEPTH_PLACEHOLDER`.
MAX_DECODED_DEPTH = 500
MAX_DEPTH_PLACEHOLDER = "(nested too deeply to decode)"
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    **NO_SIZE_LIMITS,
}
_TYPE_BY_FIRST_CHARACTER = {
    "[": "array",
    "{": "object",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# The parser also accepts these spellings of infinity, which are not in the dialect.
_UNSUPPORTED_INFINITY_PATTERN = (
    rf'\A(?:[^"+-]++|{STRING_LITERAL}|\+(?!I)|-(?!INF))*+[+-]'
)
_TOKEN_PATTERN = rf'{STRING_LITERAL}?|[\[\]{{}}]|[^"\[\]{{}}]++'


def parse_single_value(text: Column | str, data_type: str) -> Column:
    """Parse `text` into a one-element array of `data_type`, or null if it is not exactly one JSON value.

    The text is wrapped between two sentinel keys derived from its own hash, which it cannot contain.
    If it holds multiple values or closes the wrapper early, the parsed keys are no longer adjacent.
    """
    sentinel_keys = [
        F.concat(F.lit(prefix), _compute_sentinel(text).cast("string"))
        for prefix in ("before", "after")
    ]

    def wrap_value(value: Column | str) -> Column:
        return F.concat(
            F.lit('"value":{"'),
            sentinel_keys[0],
            F.lit('":'),
            value,
            F.lit(',"'),
            sentinel_keys[1],
            F.lit('":null}'),
        )

    def unwrap_value(parsed: Column) -> Column:
        return F.when(
            F.map_keys(parsed.value) == F.array(*sentinel_keys),
            F.slice(F.map_values(parsed.value), 1, 1),
        )

    depth_limited_members = F.concat(
        _build_validation_members(text),
        F.lit(","),
        wrap_value(_truncate_nesting(text, MAX_DECODED_DEPTH)),
    )
    members = F.when(
        exceeds_depth(text, MAX_DECODED_DEPTH), depth_limited_members
    ).otherwise(wrap_value(text))
    return _parse_with_sentinel(
        text, members, f"value MAP<STRING, {data_type}>,", unwrap_value
    )


def is_json(text: Column | str) -> Column:
    """Return whether `text` is exactly one JSON value. Never null."""
    return F.isnotnull(
        _parse_with_sentinel(
            text, _build_validation_members(text), "", lambda parsed: parsed.seal
        )
    )


def exceeds_depth(text: Column | str, max_depth: int) -> Column:
    """Return whether arrays and objects in `text` are nested deeper than `max_depth`."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        return F.when(depth > max_depth, depth).otherwise(
            depth + _get_depth_delta(bracket)
        )

    brackets = F.regexp_replace(text, rf'(?:[^"\[\]{{}}]++|{STRING_LITERAL}?)++', "")
    n_opening = F.octet_length(text) - F.octet_length(
        F.replace(F.replace(text, F.lit("[")), F.lit("{"))
    )
    return F.when(
        n_opening > max_depth,
        F.aggregate(F.split(brackets, ""), F.lit(0), update_depth) > max_depth,
    ).otherwise(False)


def _parse_with_sentinel(
    text: Column | str,
    members: Column,
    fields_ddl: str,
    extract: Callable[[Column], Column],
) -> Column:
    """Parse `members` as a JSON object with a trailing sentinel and apply `extract` to the result.

    Return null if the parser does not reach the sentinel or `text` is outside the supported dialect.
    """
    sentinel = _compute_sentinel(text)
    wrapped = F.concat(
        F.lit("{"), members, F.lit(',"seal":'), sentinel.cast("string"), F.lit("}")
    )
    has_infinity_prefix = F.contains(text, F.lit("+I")) | F.contains(text, F.lit("-I"))
    has_unsupported_infinity = has_infinity_prefix & F.rlike(
        text, F.lit(_UNSUPPORTED_INFINITY_PATTERN)
    )
    parsed = F.from_json(
        F.when(~has_unsupported_infinity, wrapped),
        f"{fields_ddl} seal BIGINT",
        _PARSER_OPTIONS,
    )
    return evaluate_once(parsed, lambda obj: F.when(obj.seal == sentinel, extract(obj)))


def _compute_sentinel(text: Column | str) -> Column:
    return F.xxhash64(text)


def _build_validation_members(text: Column | str) -> Column:
    """Embed `text` as both a member value and an array's contents. Only a single JSON value is valid as both.

    The parser validates members missing from the schema without recursion, so this works at any depth.
    """
    return F.concat(F.lit('"member":'), text, F.lit(',"elements":['), text, F.lit("]"))


def _truncate_nesting(text: Column | str, max_depth: int) -> Column:
    """Replace arrays and objects nested deeper than `max_depth` with `MAX_DEPTH_PLACEHOLDER`."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc.depth + _get_depth_delta(token)
        appended_text = F.concat(
            acc.text,
            F.when(depth > max_depth, f'"{MAX_DEPTH_PLACEHOLDER}"').otherwise(token),
        )
        return F.struct(
            depth.alias("depth"),
            F.when(acc.depth > max_depth, acc.text)
            .otherwise(appended_text)
            .alias("text"),
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    return F.aggregate(tokens, F.expr("struct(0 AS depth, '' AS text)"), consume_token)[
        "text"
    ]


def _get_depth_delta(token: Column) -> Column:
    return F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def first_non_whitespace_char(text: Column | str) -> Column:
    """Return the first non-whitespace character, or an empty string for blank text."""
    return F.substring(F.ltrim(text, F.lit(JSON_WHITESPACE)), 1, 1)


def json_kind(valid_json: Column | str) -> Column:
    """Return the type of already validated JSON: `array`, `object`, `string`, `number`, `boolean` or `null`."""
    type_by_char = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_by_char, first_non_whitespace_char(valid_json)),
        F.lit("number"),
    )
    return F.when(F.isnotnull(valid_json), json_type)


def json_array_length(valid_json: Column | str) -> Column:
    """Return the length of a JSON array, or null for other values. Unlike the Spark built-in, this accepts NaN."""
    return F.array_size(F.get(parse_single_value(valid_json, "ARRAY<STRING>"), 0))


def variant_type(value: Column | str) -> Column:
    """Infer the column type of a variant value, or return null for a JSON null.

    The type is `bigint` for integer literals that fit in 64 bits, `double` for all other numbers,
    and otherwise `string`, `boolean`, `struct` or `array`.
    """
    return type_for_schema(F.schema_of_variant(value))


def type_for_schema(schema: Column | str) -> Column:
    """Map a `schema_of_variant` result to its `variant_type`, so callers can group by schema first."""
    return _map_type_family(
        schema, "BIGINT:bigint,DECIMAL:double,DOUBLE:double,OBJECT:struct"
    )


def json_kind_for_schema(schema: Column | str) -> Column:
    """Map a `schema_of_variant` result to its `json_kind`."""
    return _map_type_family(
        schema, "BIGINT:number,DECIMAL:number,DOUBLE:number,OBJECT:object,VOID:null"
    )


def _map_type_family(schema: Column | str, extra_mappings: str) -> Column:
    base_type = F.substring_index(F.substring_index(schema, "<", 1), "(", 1)
    return F.try_element_at(
        F.str_to_map(
            F.lit(f"STRING:string,BOOLEAN:boolean,ARRAY:array,{extra_mappings}")
        ),
        base_type,
    )
