"""Check batch payload reports on full tables against plain Python reference implementations."""

import json
import re
import statistics
from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.support import live
from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tests.support.plain import (
    INVALID,
    as_double,
    as_integer,
    as_text,
    get_json_type,
    parse_json_lenient,
    live_quotes,
    quote_fields,
    parse_payload_records,
    parse_json_strict,
    decode_text,
)
from tests.support.tables import at
from tickloom.plans.api import answers
from tickloom.plans.topics import drift, feeds, reading, salvage, senders
from tickloom.schemas import MESSAGE_ID_COLUMNS


def get_nested_value(value, *path):
    for segment in path:
        if isinstance(segment, int):
            value = value[segment] if isinstance(value, list) and value else None
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value


def instance_or_none(expected_type, value):
    return value if isinstance(value, expected_type) else None


def test_inspect_topic_classifies_each_payload(spark, tables):
    expected = []
    for m in tables.messages():
        value = parse_json_strict(m.msg_value)
        text = decode_text(m.msg_value)
        if value is not INVALID:
            kind = get_json_type(value)
        else:
            kind = (
                "no_value"
                if text is None
                else "bad_json" if text.encode() == m.msg_value else "bad_utf8"
            )
        size = len(value) if isinstance(value, list | dict) else None
        expected.append(
            (
                m.topic,
                m.msg_partition,
                m.msg_offset,
                m.msg_timestamp,
                decode_text(m.msg_key),
                text,
                kind,
                size,
            )
        )
    assert_same_rows(reading.inspect_topic(spark, tables.path), expected)


def test_canonical_payloads_preserve_values(spark, tables):
    canonical = {
        row[:3]: row[-1]
        for row in collect_rows(reading.canonical_payloads(spark, tables.path))
    }
    assert len(canonical) == len(tables.messages())
    for m in tables.messages():
        text = canonical[m.topic, m.msg_partition, m.msg_offset]
        if parse_json_strict(m.msg_value) is INVALID:
            assert text is None
        else:
            assert json.loads(text) == json.loads(m.msg_value, parse_constant=str)


def test_time_range_is_scanned_as_offset_range(spark, tables):
    expected = []
    for partition, messages in group_by_key(
        tables.messages("quotes"), lambda m: m.msg_partition
    ).items():
        start, end = (
            min(
                (m.msg_offset for m in messages if m.msg_timestamp >= timestamp),
                default=float("inf"),
            )
            for timestamp in (at(), at(days=1))
        )
        in_range = [m for m in messages if start <= m.msg_offset < end]
        expected += [
            (partition, m.msg_offset, m.msg_timestamp, decode_text(m.msg_value))
            for m in in_range
        ]
    assert_same_rows(reading.scan_topic_range(spark, tables.path), expected)


def test_consumer_group_backlog_starts_at_committed_offsets(spark, tables):
    assert_same_rows(
        reading.unread_messages(spark, tables.path),
        live.expected_unconsumed_messages(tables, "dashboard"),
    )


def test_payload_texts_replace_invalid_bytes(spark, tables):
    assert_same_rows(
        reading.payload_texts(spark, tables.path),
        ((decode_text(m.msg_value),) for m in tables.messages()),
    )


def test_exploded_records_match_quotes(spark, tables):
    expected = [
        (topic, *q.place, *q.fields)
        for topic in ("quotes", "quotes_otc")
        for q in live_quotes(tables, topic)
    ]
    assert_same_rows(
        reading.quote_records(spark, tables.path).select(
            *MESSAGE_ID_COLUMNS, "list_pos", "data.*"
        ),
        expected,
    )


def test_nested_partner_records_flatten_to_columns(spark, tables):
    expected = []
    for m in tables.messages("quotes_partner"):
        for list_pos, record in enumerate(
            instance_or_none(
                list,
                get_nested_value(parse_json_lenient(decode_text(m.msg_value)), "data"),
            )
            or []
        ):
            paths = [
                ["ticker"],
                ["company"],
                ["last", "px"],
                ["last", "chg"],
                ["last", "pct"],
            ]
            field_values = (as_text(get_nested_value(record, *path)) for path in paths)
            expected.append(
                (m.topic, m.msg_partition, m.msg_offset, list_pos, *field_values)
            )
    flattened_df = reading.partner_records(spark, tables.path)
    assert flattened_df.columns[4:] == [
        "ticker",
        "company",
        "last_px",
        "last_chg",
        "last_pct",
    ]
    assert_same_rows(flattened_df, expected)


def test_extended_schema_adds_columns_without_dropping_rows(spark, tables):
    expected = []
    for m in tables.messages("quotes", "quotes_otc"):
        for list_pos, record in enumerate(parse_payload_records(m.msg_value)):
            base_fields = (
                as_text(record.get("symbol")),
                as_double(record.get("price")),
            )
            added_fields = (
                as_integer(record.get("volume")),
                instance_or_none(bool, record.get("halted")),
                instance_or_none(list, record.get("tags")),
            )
            venue = (
                as_text(get_nested_value(record, "venue", "code")),
                as_integer(get_nested_value(record, "venue", "lot"), bits=32),
            )
            expected.append(
                (
                    m.topic,
                    m.msg_partition,
                    m.msg_offset,
                    list_pos,
                    *base_fields,
                    *added_fields,
                    *venue,
                )
            )
    assert_same_rows(reading.extended_quotes(spark, tables.path), expected)


def test_salvage_recovers_longest_parsable_array_prefix(spark, tables):
    expected = []
    for m in tables.messages("quotes"):
        text = decode_text(m.msg_value) or ""
        if text.lstrip().startswith("[") and not parse_payload_records(m.msg_value):
            parsed_prefixes = (
                parse_json_lenient(text[: brace.end()] + "]")
                for brace in re.finditer("}", text)
            )
            elements = max(
                (value for value in parsed_prefixes if value is not INVALID),
                key=len,
                default=[],
            )
            objects = [
                (list_pos, value)
                for list_pos, value in enumerate(elements)
                if isinstance(value, dict)
            ]
            expected += [
                (m.msg_partition, m.msg_offset, list_pos, *quote_fields(value))
                for list_pos, value in objects
            ]
    assert_same_rows(salvage.salvage_rejected_quotes(spark, tables.path), expected)


def test_schema_drift_counts_values_at_every_depth(spark, tables):
    occurrences = defaultdict(list)

    def visit(message, path, value):
        occurrences[message.topic, path, get_json_type(value)].append(
            (message.msg_timestamp, id(message))
        )
        for name, member in (instance_or_none(dict, value) or {}).items():
            visit(message, f"{path}.{name}", member)
        for element in instance_or_none(list, value) or []:
            visit(message, f"{path}[]", element)

    for message in tables.messages():
        if (value := parse_json_strict(message.msg_value)) is not INVALID:
            visit(message, "$", value)
    expected = [
        (*key, len(seen), len(set(seen)), min(seen)[0], max(seen)[0])
        for key, seen in occurrences.items()
    ]
    assert_same_rows(drift.schema_drift(spark, tables.path), expected)


def test_reconciliation_accounts_for_every_fetch_and_message(spark, tables):
    feed_keys = {feed.feed_id: (feed.topic, feed.feed_name) for feed in tables["feeds"]}
    calls = tables["api_responses"]
    request_times = sorted(call.requested_at for call in calls)
    fetched = Counter(
        (*feed_keys[c.feed_id], c.requested_at)
        for c in calls
        if c.status == 200 and c.feed_id in feed_keys
    )
    in_range = [
        m
        for m in tables.messages()
        if request_times and request_times[0] <= m.msg_timestamp <= request_times[-1]
    ]
    keyed_messages = [m for m in in_range if m.msg_key is not None]
    published = Counter(
        (m.topic, decode_text(m.msg_key), m.msg_timestamp) for m in keyed_messages
    )
    surplus = published - fetched
    duplicates = Counter(
        {join_key: n for join_key, n in surplus.items() if join_key in fetched}
    )
    columns = (
        fetched,
        fetched & published,
        fetched - published,
        duplicates,
        surplus - duplicates,
    )
    expected = [
        (
            *feed,
            *(sum(column[join_key] for join_key in join_keys) for column in columns),
        )
        for feed, join_keys in group_by_key(
            fetched | published, lambda join_key: join_key[:2]
        ).items()
    ]
    assert_same_rows(feeds.publish_reconciliation(spark, tables.path), expected)


def test_key_placement_includes_null_keys(spark, tables):
    message_counts = Counter(
        (m.topic, m.msg_partition, m.msg_key) for m in tables.messages()
    )
    partition_sizes = Counter((m.topic, m.msg_partition) for m in tables.messages())
    partitions_per_key = Counter((topic, key) for topic, _, key in message_counts)
    expected = [
        (
            topic,
            partition,
            decode_text(key),
            n,
            n / partition_sizes[topic, partition],
            partitions_per_key[topic, key],
        )
        for (topic, partition, key), n in message_counts.items()
    ]
    assert_same_rows(senders.key_placement(spark, tables.path), expected)


def test_partner_delays_compare_event_time_with_message_timestamp(spark, tables):
    delays = defaultdict(list)
    for m in tables.messages("quotes_partner"):
        payload = parse_json_lenient(decode_text(m.msg_value))
        as_of = as_integer(get_nested_value(payload, "asOf"))
        if (
            m.msg_key is not None
            and as_of is not None
            and isinstance(get_nested_value(payload, "data"), list)
        ):
            delays[decode_text(m.msg_key)].append(
                (m.msg_timestamp - datetime.fromtimestamp(as_of, UTC)).total_seconds()
            )
    expected = [
        (
            feed,
            len(seconds),
            statistics.median(seconds),
            max(seconds),
            statistics.median(seconds) > 60,
        )
        for feed, seconds in delays.items()
    ]
    assert_same_rows(senders.partner_feed_delays(spark, tables.path), expected)


def test_schema_inference_uses_all_records(spark, tables):
    def infer_type(value):
        type_names = {bool: "boolean", dict: "struct", list: "array", str: "string"}
        return type_names.get(
            type(value), "double" if as_integer(value) is None else "bigint"
        )

    bodies = (
        instance_or_none(list, parse_json_strict(call.body)) or []
        for call in tables["api_responses"]
        if call.status == 200
    )
    records = [
        record
        for body in bodies
        if all(isinstance(element, dict) for element in body)
        for record in body
    ]
    expected = []
    for name in {name for record in records for name in record}:
        values = [record[name] for record in records if record.get(name) is not None]
        types = set(map(infer_type, values))
        inferred = (
            types.pop()
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )
        expected.append((name, inferred, len(values), len(records) - len(values)))
    assert_same_rows(answers.infer_table(spark, tables.path), expected)


def test_each_response_is_tabulated_separately(spark, tables):
    def canonicalize_json(value):
        return json.dumps(
            json.loads(json.dumps(value), parse_int=float), sort_keys=True
        )

    expected = []
    for call in tables["api_responses"]:
        records = instance_or_none(list, parse_json_strict(call.body)) or []
        if call.status == 200 and all(isinstance(record, dict) for record in records):
            for column_no, name in enumerate(
                dict.fromkeys(name for record in records for name in record)
            ):
                for row_no, value in enumerate(record.get(name) for record in records):
                    kind = get_json_type(value).replace("null", "empty")
                    number = float(value) if kind == "number" else None
                    text = (
                        json.dumps(value)
                        if kind == "boolean"
                        else instance_or_none(str, value)
                    )
                    nested = (
                        canonicalize_json(value)
                        if kind in ("object", "array")
                        else None
                    )
                    expected.append(
                        (
                            call.response_id,
                            row_no,
                            column_no,
                            name,
                            kind,
                            number,
                            text,
                            nested,
                        )
                    )
    cells = collect_rows(answers.show_answer_tables(spark, tables.path))
    assert_same_rows(
        (
            (*cell[:-1], cell[-1] and canonicalize_json(json.loads(cell[-1])))
            for cell in cells
        ),
        expected,
    )


def test_extract_path_returns_only_values_of_expected_type(spark, tables):
    expected = []
    for call in tables["api_responses"]:
        body = parse_json_strict(call.body)
        price = get_nested_value(body, 0, "price")
        symbols = [
            get_nested_value(element, "symbol")
            for element in instance_or_none(list, body) or []
        ]
        expected.append(
            (
                call.response_id,
                instance_or_none(str, get_nested_value(body, 0, "symbol")),
                float(price) if type(price) in (int, float) else None,
                instance_or_none(str, get_nested_value(body, 0, "venue", "code")),
                instance_or_none(str, get_nested_value(body, "data", 0, "last", "px")),
                as_integer(get_nested_value(body, "error", "code")),
                instance_or_none(str, get_nested_value(body, "error", "message")),
                [symbol for symbol in symbols if isinstance(symbol, str)],
            )
        )
    assert_same_rows(answers.extract_path(spark, tables.path), expected)
