"""Tests for tailing live topics. The malformed payloads are synthetic."""

import json

from tests.support.compare import assert_same_rows
from tests.support.tables import at, message, write_table
from tickloom.sinks.delivery import AVAILABLE_NOW
from tickloom.sources.brokers import FolderBroker
from tickloom.streaming.following import LineFileSink, follow_messages

EXPECTED_OUTPUT_BY_PAYLOAD = {
    b'[1,\r\n\t"a\\tb", NaN]': ("array", '[1, "a\\tb", NaN]'),
    b'[cut\t"off"]\n': ("bad_json", '[cut\t"off"]\n'),
    b"\xff": ("bad_utf8", "\ufffd"),
    b"": ("bad_json", ""),
    b"null": ("null", "null"),
    None: ("no_value", None),
}


def test_console_prints_only_new_messages_in_offset_order(spark, tmp_path, capsys):
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    for name, offsets in (("backlog", range(5)), ("new", range(60, 4, -1))):
        write_table(
            tmp_path / "topics" / f"{name}.parquet",
            "topic_messages",
            [message(n, str(n)) for n in offsets],
        )
        follow_messages(
            broker, f"{tmp_path}/progress", trigger=AVAILABLE_NOW
        ).awaitTermination()
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    printed = [(json.loads(envelope)["msg_offset"], value) for envelope, value in lines]
    assert printed == [(offset, str(offset)) for offset in range(5, 61)]


def test_line_file_sink_round_trips_any_payload(spark, tmp_path):
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    sink = LineFileSink(spark, f"{tmp_path}/lines")
    messages = [
        message(10 * n, payload, key="a\tb\n", seconds=1e-6)
        for n, payload in enumerate(EXPECTED_OUTPUT_BY_PAYLOAD)
    ]
    for batch_start in (0, 3):
        write_table(
            tmp_path / "topics" / f"{batch_start}.parquet",
            "topic_messages",
            messages[batch_start : batch_start + 3][::-1],
        )
        query = follow_messages(
            broker,
            f"{tmp_path}/progress",
            sink=sink,
            start="earliest",
            trigger=AVAILABLE_NOW,
        )
        query.awaitTermination()
    expected = [
        ("quotes", 0, 10 * n, n + 1, at(1e-6), 0, "a\tb\n", *output)
        for n, output in enumerate(EXPECTED_OUTPUT_BY_PAYLOAD.values())
    ]
    assert_same_rows(sink.read(), expected)
