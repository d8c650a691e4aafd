"""Tests for parsing, encoding and schema inference on individual payloads. The malformed payloads are synthetic."""

import json
import math

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import INVALID, parse_json_strict
from tests.support.tables import at, message
from tickloom.functions.json_values import (
    MAX_DECODED_DEPTH,
    MAX_DEPTH_PLACEHOLDER,
    is_json,
    parse_single_value,
)
from tickloom.operators.cells import explode_table_cells
from tickloom.operators.codec import decode_messages, encode_arrays
from tickloom.operators.inference import (
    infer_columns,
    explode_json_records,
    build_typed_table,
)
from tickloom.operators.paths import JsonPath, extract_paths
from tickloom.operators.records import (
    flatten_records,
    parse_message_quotes,
    parse_message_records,
)
from tickloom.plans.topics.drift import profile_payloads
from tickloom.plans.topics.reading import EXTENDED_QUOTE_SCHEMA, describe_messages
from tickloom.plans.topics.salvage import salvage_quotes
from tickloom.schemas import MESSAGE_SCHEMA, PRICE_SCHEMA, QUOTE_SCHEMA, QUOTE_FIELDS
from tickloom.streaming.providers import parse_provider_quotes

LARGE_EXAMPLE_SETTINGS = example_settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
JSON_FRAGMENTS = [*"[]{},:\"'\\ \n01-+.e", '"a"', "NaN", "null", "INF", "Infinity"]
LENIENT_CASES = {
    b'[{"symbol": "a", "price": 1.5}, {"symbol": "a", "price": 2}]': [
        ("a", 1.5),
        ("a", 2.0),
    ],
    b'{"symbol": "a", "price": 1}': [("a", 1.0)],
    b'{"unrelated": "object"}': [(None, None)],
    b"[null, {}]": [(None, None), (None, None)],
    b'[{"symbol": " a", "price": "1.5", "extra": 1}]': [(" a", None)],
    b'[{"symbol": 7, "price": "-Infinity"}]': [("7", -math.inf)],
    b'[{"SYMBOL": "a", "price": NaN}] tail': [(None, math.nan)],
    b"[{'symbol': 'a', 'symbol': '\\u00e9\xff'}]": [("é�", None)],
    b'{"price": 1, "price": "x"}': [(None, 1.0)],
    b'{"price": "+INF"}': [(None, math.inf)],
    b'[{"symbol": "A", "name": "\\u12", "price": 2}]': [("A", 2.0)],
    b'[{"symbol": "A", "volume": "\\u12", "price": 2}]': [],
    b'[{"symbol": "A", "tags": ["\\u12", 1], "price": 2}]': [],
    b'[{"symbol": "A", "tags": %s, "n": %s}]'
    % (b"[" * 1200 + b"]" * 1200, b"9" * 1200): [("A", None)],
    b'[{"symbol": "a"}, 5]': [],
    b'[{"symbol": "a"}, {"symbol":': [],
    **dict.fromkeys([b"[]", b"42", b"null", b"words", b"", None], []),
}


def create_messages_df(spark, payloads):
    return spark.createDataFrame(
        [message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def create_texts_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "body STRING")


@pytest.mark.parametrize("schema", [PRICE_SCHEMA, QUOTE_SCHEMA, EXTENDED_QUOTE_SCHEMA])
def test_lenient_parsing_is_consistent_across_schemas(spark, schema):
    passthrough_cols = ["msg_value", "list_pos"]
    parsed = parse_message_records(
        create_messages_df(spark, LENIENT_CASES), schema, passthrough_cols
    ).select(*passthrough_cols, "symbol", "price")
    expected = [
        (payload, position, *row)
        for payload, rows in LENIENT_CASES.items()
        for position, row in enumerate(rows)
    ]
    assert_same_rows(parsed, expected)


def test_handles_malformed_partner_payloads(spark):
    entry = '{"ticker": "A", "last": {"px": "1,204.50", "chg": "n/a", "pct": "+0.40%"}}'
    quote = ("A", None, None, 1204.5, 0.4)
    cases = {
        f'{{"asOf": 1743465660, "data": [{entry}, null]}} tail': [
            (at(60), *quote),
            (at(60), *[None] * 5),
        ],
        f'{{"asOf": 99999999999999999, "data": [{entry}]}}': [(at(), *quote)],
        f'{{"asOf": 1.5, "data": [{entry}]}}'.replace('"', "'"): [(at(), *quote)],
        f'{{"data": [{entry}]': [],
        f'{{"data": [{entry}], "note": "cut': [],
        f'{{"data": [{entry}, 5, {entry}]}}': [],
        f'{{"data": {entry}}}': [],
        f'[{{"data": [{entry}]}}]': [],
    }
    messages = [
        message(offset, text, topic="quotes_partner")
        for offset, text in enumerate(cases)
    ]
    quotes = parse_provider_quotes(
        spark.createDataFrame(messages, MESSAGE_SCHEMA)
    ).select("msg_offset", "quote_ts", *QUOTE_FIELDS)
    assert_same_rows(
        quotes,
        [(offset, *row) for offset, rows in enumerate(cases.values()) for row in rows],
    )


@LARGE_EXAMPLE_SETTINGS
@given(
    st.lists(
        st.tuples(*[st.none() | st.text()] * 2, *[st.none() | st.floats()] * 3),
        min_size=40,
    )
)
def test_encode_parse_round_trip(spark, quotes):
    rows = [(index % 3, index // 3, *quote) for index, quote in enumerate(quotes)]
    df = spark.createDataFrame(
        rows[::-1], f"snapshot INT, list_pos INT, {QUOTE_SCHEMA}"
    )
    decoded = parse_message_quotes(
        encode_arrays(df, QUOTE_FIELDS, ["snapshot"], "list_pos"),
        ["snapshot", "list_pos"],
    )
    assert sorted(map(repr, collect_rows(decoded))) == sorted(map(repr, rows))


@LARGE_EXAMPLE_SETTINGS
@given(st.lists(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=7), min_size=300))
def test_strict_validation_matches_python_parser(spark, token_lists):
    texts = ["".join(tokens) for tokens in token_lists]
    texts += [
        "+INF",
        "[-INF]",
        '{"a": +Infinity}',
        '["+INF", -Infinity, 1e+2]',
        "1}",
        "1]",
    ]
    texts += ['1,"x":2', '1],"x":[2', '1},"x":{"y":2', '1},"value":{"y":2']
    expected = [(text, *[parse_json_strict(text) is not INVALID] * 2) for text in texts]
    result_df = create_texts_df(spark, *texts).select(
        "body", is_json("body"), parse_single_value("body", "STRING").isNotNull()
    )
    assert_same_rows(result_df, expected)


def test_deep_nesting_and_long_values_are_valid_json(spark):
    nested_json = "[" * 20_000 + '"]\\"["' + "]" * 20_000
    cases = {
        f'{{"a": {nested_json}, "b": {"9" * 1200}, "a": 1}}': ("object", 2),
        f"[{nested_json}, {nested_json}, 3]": ("array", 3),
        "[" + "[], " * 2000 + "[]]": ("array", 2001),
        "9" * 1200: ("number", None),
        nested_json.replace('"]]', '" 1]]'): ("bad_json", None),
        nested_json[:-1]: ("bad_json", None),
    }
    result_df = describe_messages(create_messages_df(spark, cases)).select(
        "msg_offset", "json_kind", "n_children"
    )
    assert_same_rows(
        result_df,
        [(offset, *expected) for offset, expected in enumerate(cases.values())],
    )
    decoded = (
        decode_messages(create_messages_df(spark, [nested_json]))
        .selectExpr("to_json(payload)")
        .first()[0]
    )
    assert (
        decoded
        == "[" * MAX_DECODED_DEPTH
        + f'"{MAX_DEPTH_PLACEHOLDER}"'
        + "]" * MAX_DECODED_DEPTH
    )
    assert collect_rows(
        create_texts_df(spark, nested_json, nested_json[1:]).select(is_json("body"))
    ) == [(True,), (False,)]


def test_drift_profile_is_independent_of_planned_levels(spark, awkward):
    messages = create_messages_df(
        spark, [*(m.msg_value for m in awkward.messages()), b'[[{"\\ud800": [+INF]}]]']
    )
    assert_same_rows(
        profile_payloads(messages, planned_levels=1), profile_payloads(messages)
    )
    paths = profile_payloads(
        create_messages_df(spark, ["[" * 3000 + "]" * 3000])
    ).selectExpr("length(json_path)", "n_values")
    assert_same_rows(paths, [(1 + 2 * level, 1) for level in range(3000)])


def test_strict_decoding_error_reports_partition_and_offset(spark):
    decoded = decode_messages(
        create_messages_df(spark, [b'{"a": NaN, "a": [1]}', None])
    )
    assert_same_rows(
        decoded.selectExpr("json_kind", "to_json(payload)"),
        [("object", '{"a":[1]}'), ("no_value", None)],
    )
    for payload, kind in ((b"[1] tail", "bad_json"), (b'"\xff"', "bad_utf8")):
        with pytest.raises(Exception, match=f"partition 0, offset 1: {kind}"):
            decode_messages(create_messages_df(spark, [b"1", payload])).count()


def test_salvage_recovers_exactly_the_complete_objects_from_truncated_snapshots(spark):
    objects = [
        json.dumps({"symbol": symbol, "venue": {"tags": ["}", []]}})
        for symbol in ('a"}', "b\\", "c],")
    ]
    text = f"[{' , '.join(objects)}]"
    end_positions = [text.index(record) + len(record) for record in objects]
    salvaged = salvage_quotes(
        create_messages_df(spark, [text[:length] for length in range(len(text))])
    )
    expected = [
        (length, index, json.loads(objects[index])["symbol"])
        for length in range(len(text))
        for index, end in enumerate(end_positions)
        if end <= length
    ]
    assert_same_rows(salvaged.select("msg_offset", "list_pos", "symbol"), expected)


def test_flatten_records_selects_and_orders_fields(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, struct(2 AS a, struct(3 AS `c.d`) AS b, 4 AS e) AS data"
    )
    assert flatten_records(
        nested_df, fields=["b", "a"], keep=["id"]
    ).first().asDict() == {"id": 1, "b_c.d": 3, "a": 2}


def test_json_paths_traverse_nested_arrays(spark):
    body_df = create_texts_df(
        spark, '{"rows": [{"n": [1, 2.5, "3"]}, 7, {"n": [4], "on": true}]}'
    )
    paths = {
        "numbers": JsonPath("$.rows[*].n[*]", "double"),
        "on": JsonPath("$.rows[2].on", "boolean"),
    }
    assert collect_rows(extract_paths(body_df, "body", paths)) == [
        ([1.0, 2.5, 4.0], True)
    ]
    with pytest.raises(ValueError, match="must be one of"):
        JsonPath("$.a", "date")


def test_infers_column_types(spark):
    bodies = [
        '[{"n": 1, "x": 1, "mixed": 1, "o": {"a": 1}}, {"n": 2, "x": 2.5, "mixed": "a", "o": null}]',
        '[{"N": true}]',
    ]
    records = explode_json_records(create_texts_df(spark, *bodies), "body")
    typed_df = build_typed_table(records, infer_columns(records))
    assert dict(typed_df.dtypes) == {
        "mixed": "string",
        "n": "bigint",
        "x": "double",
        "N_2": "boolean",
        "o": "variant",
    }
    assert_same_rows(
        typed_df.selectExpr("n", "x", "mixed", "to_json(o)", "N_2"),
        [
            (1, 1.0, "1", '{"a":1}', None),
            (2, 2.5, "a", None, None),
            (None, None, None, None, True),
        ],
    )


def test_cells_distinguish_non_finite_numbers_from_strings(spark):
    bodies = create_texts_df(
        spark,
        '[{"n": -Infinity, "s": "NaN", "a": [NaN, "NaN", -1]}]',
        "[{NaN: 1}]",
        '[{"n":+Infinity}]',
    )
    assert_same_rows(
        explode_table_cells(
            bodies.selectExpr("length(body) AS id", "body"), "id", "body"
        ).drop("id", "row_no"),
        [
            (0, "n", "number", -math.inf, None, None),
            (1, "s", "string", None, "NaN", None),
            (2, "a", "array", None, None, '[NaN,"NaN",-1]'),
        ],
    )


def test_typed_table_includes_all_fields_or_raises_above_max_columns(spark):
    record = {f"m{index}": index for index in range(1001)}
    records = explode_json_records(create_texts_df(spark, json.dumps([record])), "body")
    columns = infer_columns(records)
    assert build_typed_table(records, columns).first().asDict() == record
    with pytest.raises(ValueError, match="more than 1000 member names"):
        build_typed_table(records, columns, max_columns=1000)
