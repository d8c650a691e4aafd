"""Test fetching, polling and publishing with stubbed network calls. All API keys here are fake."""

import io
import json
import time
from collections import Counter
from http.client import HTTPResponse
from itertools import pairwise
from types import SimpleNamespace
from urllib import request
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tickloom.producer.end_to_end import run_feeds
from tickloom.producer.fetching import Publisher
from tickloom.producer.lines import publish_lines, read_received_lines
from tickloom.producer.polling import poll_feeds, min_poll_interval
from tickloom.schemas import QUOTE_SCHEMA, TABLE_SCHEMAS
from tickloom.sinks.parquet import AppendTable
from tickloom.sources.brokers import FolderBroker, KafkaBroker
from tickloom.sources.http import HttpApi, http_get, add_query_parameter

API_KEY = "made up&key=1"


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def api(tmp_path):
    """Return a stub API that responds based on the URL path and logs each call to a file."""
    call_log_path = tmp_path / "calls.txt"

    def fake_get(url, timeout_seconds):
        parts = urlsplit(url)
        with call_log_path.open("a") as log_file:
            log_file.write(f"{parts.path}\n")
        if parse_qs(parts.query).get("apikey") != [API_KEY]:
            return 401, '{"error": "no key"}'
        if parts.path == "/slow":
            raise TimeoutError(url)
        return {
            "/ok": (200, '[{"symbol": "A"}]'),
            "/html": (200, "<html>"),
            "/busy": (429, "{}"),
        }[parts.path]

    return HttpApi(get=fake_get, backoff_seconds=0, tasks=2)


def create_runs_df(spark, *paths, key=API_KEY):
    feeds = [
        (feed_id, path, "quotes", f"https://api.invalid/{path}?n=1", key, 5)
        for feed_id, path in enumerate(paths)
    ]
    return spark.createDataFrame(feeds, TABLE_SCHEMAS["feeds"]).withColumn(
        "run_id", F.lit(1)
    )


def count_api_calls(tmp_path) -> Counter:
    return Counter((tmp_path / "calls.txt").read_text().split())


@pytest.mark.parametrize(
    ("url", "key", "expected"),
    [
        ("https://h/p", "k", "https://h/p?apikey=k"),
        (
            "https://h/p?a=b%20c#top",
            "é &=",
            "https://h/p?a=b%20c&apikey=%C3%A9+%26%3D#top",
        ),
        ("https://h/p?a=1", None, "https://h/p?a=1"),
    ],
)
def test_api_key_is_added_as_encoded_query_parameter(url, key, expected):
    assert add_query_parameter(url, "apikey", key) == expected


@pytest.mark.parametrize(
    ("statuses", "tries"),
    [([200], 1), ([404], 1), ([600], 1), ([503, 200], 2), ([None, 429, 500, 200], 3)],
)
def test_retries_are_bounded_and_back_off(monkeypatch, statuses, tries):
    remaining_statuses, delays = iter(statuses), []

    def fake_get(url, timeout_seconds):
        if (status := next(remaining_statuses)) is None:
            raise ConnectionResetError
        return status, "body"

    monkeypatch.setattr(time, "sleep", delays.append)
    response = HttpApi(get=fake_get).call("https://api.invalid", None)
    assert (response.tries, response.status) == (tries, statuses[tries - 1])
    assert delays == [1, 2][: tries - 1]


def test_chunked_response_is_read_in_full(monkeypatch):
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (b'["\xc3', b'\xa9"]', b"")
    )
    raw_response = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunks
    )
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
    response.begin()
    monkeypatch.setattr(request, "urlopen", lambda url, timeout: response)
    assert http_get("https://api.invalid", 5) == (200, '["é"]')


def test_http_get_returns_error_status_and_raises_on_read_timeout(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down \xff")
        )

    monkeypatch.setattr(request, "urlopen", raise_rate_limit_error)
    assert http_get("https://api.invalid", 5) == (429, "slow down �")
    with pytest.raises(TimeoutError):
        http_get("https://api.invalid", -1)


def test_api_key_is_redacted_from_error_body():
    api = HttpApi(
        get=lambda url, timeout_seconds: (403, f"{API_KEY} may not get {url}")
    )
    assert (
        api.call("https://api.invalid", API_KEY).body
        == "*** may not get https://api.invalid?apikey=***"
    )


def test_feed_url_cannot_read_local_files():
    assert HttpApi(max_tries=1).call(f"file://{__file__}", None).body is None


def test_failures_are_logged_but_not_published_and_api_key_is_not_stored(
    spark, api, broker, tmp_path
):
    requests_df = create_runs_df(spark, "ok", "html", "busy", "slow").union(
        create_runs_df(spark, "keyless", key=None)
    )
    publisher = Publisher(spark, api, broker, str(tmp_path / "log"))
    for _ in range(2):
        log_df = publisher.send(requests_df.withColumn("poll_no", F.lit(0)))
    assert_same_rows(
        log_df.select("feed_name", "tries", "status", "outcome"),
        [
            ("ok", 1, 200, "published"),
            ("html", 1, 200, "bad_body"),
            ("busy", 3, 429, "http_error"),
            ("slow", 3, None, "timeout"),
            ("keyless", 1, 401, "http_error"),
        ],
    )
    assert count_api_calls(tmp_path).total() == 9
    assert collect_rows(broker.scan().select("msg_key", "msg_value")) == [
        (b"ok", b'[{"symbol": "A"}]')
    ]
    assert "made" not in repr(collect_rows(spark.read.parquet(str(tmp_path / "log"))))


def test_poll_is_not_refetched_after_publish_failure(
    spark, api, broker, tmp_path, monkeypatch
):
    original_publish = FolderBroker.publish

    def fail_third_publish(self, messages, topic=None, token=None, order=()):
        if token.endswith("-3"):
            raise ConnectionError("planned outage")
        original_publish(self, messages, topic, token, order)

    def poll():
        publisher = Publisher(spark, api, broker, str(tmp_path / "log"))
        poll_feeds(
            create_runs_df(spark, "ok"),
            publisher,
            str(tmp_path / "progress"),
            polls=4,
            pause_seconds=0,
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned outage"
    ):
        patch.setattr(FolderBroker, "publish", fail_third_publish)
        poll()
    assert broker.scan().count() == 2
    poll()
    poll()
    assert broker.scan().count() == count_api_calls(tmp_path)["/ok"] == 4


def test_polling_respects_interval(spark, tmp_path):
    class TimingPublisher:
        times = []

        def send(self, requests, batch_no):
            self.times.append(time.monotonic())

    poll_feeds(
        create_runs_df(spark, "ok"),
        TimingPublisher(),
        str(tmp_path),
        polls=3,
        pause_seconds=2,
    )
    assert len(TimingPublisher.times) == 3
    assert all(
        later - earlier > 1.99 for earlier, later in pairwise(TimingPublisher.times)
    )


def test_min_poll_interval_scales_with_most_shared_api_key(spark):
    assert min_poll_interval(create_runs_df(spark, "a")) == pytest.approx(345.6)
    assert min_poll_interval(
        create_runs_df(spark, *"abc").union(create_runs_df(spark, *"defg", key=None))
    ) == pytest.approx(3 * 345.6)


def test_successful_run_publishes_twelve_messages_exactly_once(
    spark, api, broker, tmp_path
):
    sink = AppendTable(spark, str(tmp_path / "out"), QUOTE_SCHEMA)
    for _ in range(2):
        run_feeds(
            create_runs_df(spark, "ok"),
            api,
            broker,
            [sink],
            str(tmp_path),
            pause_seconds=0,
            polls_per_batch=4,
        )
    assert count_api_calls(tmp_path).total() == 11
    timestamps = collect_rows(
        broker.scan().orderBy("msg_offset").select("msg_timestamp")
    )
    assert len(timestamps) == 12 and timestamps == sorted(timestamps)
    assert_same_rows(sink.read().select("symbol"), [("A",)] * 11 + [(None,)])


def test_each_line_is_published_as_one_raw_message(spark, broker, tmp_path):
    snapshot = json.dumps([{"symbol": "A"}, None])
    (tmp_path / "typed" / "más").mkdir(parents=True)
    (tmp_path / "typed" / "one two.txt").write_bytes(
        f" é \r\n\n{snapshot}\rlast".encode()
    )
    (tmp_path / "typed" / "más" / "again.txt").write_bytes(b"last\n")
    (tmp_path / "typed" / "empty.txt").touch()
    publish_lines(spark, str(tmp_path / "typed"), broker)
    expected = [
        (" é ", 4, 0),
        ("", 0, 0),
        (snapshot, len(snapshot), 2),
        ("last", 4, 0),
        ("last", 4, 0),
    ]
    assert_same_rows(
        read_received_lines(broker).select("line", "n_bytes", "n_quotes"), expected
    )
    assert (
        broker.scan()
        .filter("msg_key IS NULL")
        .select("msg_partition", "msg_offset")
        .distinct()
        .count()
        == 5
    )


def test_publish_lines_rejects_and_names_files_spark_would_skip(
    spark, broker, tmp_path
):
    (tmp_path / "typed" / "more").mkdir(parents=True)
    for name, content in {
        "a.txt": "a",
        "_b.txt": "b",
        "more/.c.txt": "c",
        "_SUCCESS": "",
    }.items():
        (tmp_path / "typed" / name).write_text(content)
    with pytest.raises(ValueError, match=r"skipped: _b\.txt, more/\.c\.txt$"):
        publish_lines(spark, str(tmp_path / "typed"), broker)
    assert not (tmp_path / "topics").exists()


def test_resumed_run_does_not_republish_to_kafka(spark, api, tmp_path, sent_to_kafka):
    for _ in range(2):
        publisher = Publisher(
            spark, api, KafkaBroker(spark, "host:9092"), str(tmp_path / "log")
        )
        publisher.send(create_runs_df(spark, "ok").withColumn("poll_no", F.lit(0)))
    assert [records_df.count() for _, records_df in sent_to_kafka] == [1]
