"""Check producer reports on full tables using brute-force references and exact round trips."""

import json

from tests.support.compare import assert_same_rows, group_by_key, collect_rows
from tests.support.plain import (
    INVALID,
    get_json_type,
    quote_fields,
    extract_records,
    parse_json_strict,
)
from tickloom.producer import end_to_end, fetching, polling, replay
from tickloom.schemas import QUOTE_FIELDS


def answers(tables) -> dict:
    """Map each request for a known feed to its (feed, last attempt, expected outcome, parsed JSON body)."""
    feeds = {feed.feed_id: feed for feed in tables["feeds"]}
    responses = {}
    for call in sorted(
        tables["api_responses"], key=lambda call: (call.attempt, call.response_id)
    ):
        if call.feed_id in feeds:
            value = parse_json_strict(call.body) if call.status == 200 else INVALID
            failure = {200: "bad_body", None: "timeout"}.get(call.status, "http_error")
            outcome = failure if value is INVALID else "published"
            responses[call.feed_id, call.run_id, call.poll_no] = (
                feeds[call.feed_id],
                call,
                outcome,
                value,
            )
    return responses


def test_only_valid_responses_are_published(spark, tables):
    expected = []
    for request, (feed, call, outcome, value) in answers(tables).items():
        kind = get_json_type(value) if isinstance(value, list | dict) else "scalar"
        payload_fields = (
            (kind, len(value) if kind == "array" else None, call.body)
            if outcome == "published"
            else (None,) * 3
        )
        expected.append((*request, feed.topic, outcome, *payload_fields))
    assert_same_rows(fetching.fetch_and_publish(spark, tables.path), expected)


def test_interrupted_polling_publishes_each_poll_once(spark, tables):
    expected = []
    for run, calls in group_by_key(
        answers(tables).items(), lambda item: item[0][:2]
    ).items():
        polled = {
            request[2]: value for request, (*_, value) in calls if 1 <= request[2] <= 10
        }
        published = {
            poll_no: value for poll_no, value in polled.items() if value is not INVALID
        }
        n_elements = sum(
            len(value) for value in published.values() if isinstance(value, list)
        )
        counts = (len(published), len(polled) - len(published), 10 - len(polled))
        expected.append(
            (
                *run,
                calls[0][1][0].topic,
                *counts,
                n_elements,
                max(published, default=None),
            )
        )
    assert_same_rows(polling.poll_and_publish(spark, tables.path), expected)


def test_poll_log_has_ten_rows_per_run(spark, tables):
    responses = answers(tables)
    urls = {request[:2]: feed.url for request, (feed, *_) in responses.items()}
    log_entries = {
        request: (outcome, call.status, call.body)
        for request, (_, call, outcome, _) in responses.items()
    }
    expected = [
        (
            *run,
            poll_no,
            url,
            *log_entries.get((*run, poll_no), ("unrecorded", None, None)),
        )
        for run, url in urls.items()
        for poll_no in range(1, 11)
    ]
    assert_same_rows(polling.polled_answers(spark, tables.path), expected)


def test_end_to_end_returns_every_quote_and_one_null_row_per_run(spark, tables):
    quote_payloads = {
        request: value
        for request, (feed, *_, value) in answers(tables).items()
        if feed.topic == "quotes"
    }
    quotes = [
        quote_fields(record)
        for value in quote_payloads.values()
        for record in extract_records(value)
    ]
    sentinel_rows = [(None,) * 5] * len({request[:2] for request in quote_payloads})
    assert_same_rows(
        end_to_end.feed_end_to_end(spark, tables.path), quotes + sentinel_rows
    )
    assert not spark.streams.active


def test_replayed_archive_round_trips(spark, tables):
    decoded = []
    for feed_id, snapshot_ts, n_quotes, symbols, payload in collect_rows(
        replay.encode_messages(spark, tables.path)
    ):
        records = json.loads(payload)
        assert n_quotes == len(records)
        assert symbols == [record["symbol"] for record in records]
        assert all(tuple(record) == QUOTE_FIELDS for record in records)
        decoded += [
            (feed_id, snapshot_ts, position, *quote_fields(record))
            for position, record in enumerate(records, 1)
        ]
    snapshots = group_by_key(tables.distinct_history(), lambda row: row[:2]).values()
    assert_same_rows(
        decoded,
        [
            (*row[:2], position, *row[3:8])
            for rows in snapshots
            for position, row in enumerate(rows, 1)
        ],
    )


def test_published_listings_round_trip(spark, tables):
    expected = [
        (listing.symbol, *vars(listing).values())
        for listing in tables["symbol_listings"]
    ]
    assert_same_rows(replay.published_listings(spark, tables.path), expected)
