"""Compare each streaming report, run over full tables, with a brute-force reference implementation."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.support import live
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import live_quotes, filter_with_symbol, decode_text
from tickloom.streaming import (
    changes,
    cleaning,
    forwarding,
    matching,
    monitoring,
    providers,
)


def test_providers_merge_into_one_schema(spark, tables):
    expected = [
        (
            topic,
            *q.place,
            (
                q.msg_timestamp
                if q.as_of is None
                else datetime.fromtimestamp(q.as_of, UTC)
            ),
            *q.fields,
        )
        for topic in ("quotes", "quotes_otc", "quotes_partner")
        for q in live_quotes(tables, topic)
    ]
    assert_same_rows(providers.merge_feeds(spark, tables.path), expected)


def test_quarantine_records_reason_for_each_rejected_message(spark, tables):
    assert_same_rows(
        cleaning.message_quarantine(spark, tables.path),
        (row[:5] for row in live.rejects(tables)),
    )


def test_deduplicates_resent_messages(spark, tables):
    distinct = live.expected_distinct_messages(tables)
    expected = [
        (topic, decode_text(key), timestamp, decode_text(value))
        for topic, key, timestamp, value in distinct
    ]
    assert_same_rows(cleaning.deduplicate_messages_stream(spark, tables.path), expected)


def test_mirroring_preserves_all_messages(spark, tables):
    expected = [
        (m.topic, decode_text(m.msg_key), m.msg_timestamp, decode_text(m.msg_value))
        for m in tables.messages()
    ]
    assert_same_rows(forwarding.mirrored_topics(spark, tables.path), expected)


def test_rekeying_preserves_quotes_and_partitions_by_symbol(spark, tables):
    rows = collect_rows(forwarding.rekey_by_symbol_stream(spark, tables.path))
    expected = [
        (*q.place, q.msg_timestamp, q.symbol, *q.fields)
        for q in filter_with_symbol(live_quotes(tables))
    ]
    assert_same_rows((row[:-1] for row in rows), expected)
    assert len({(row[4], row[-1]) for row in rows}) == len({row[4] for row in rows})


def test_heavy_hitter_counts_are_within_error_bounds(spark, tables):
    counts = Counter(
        (quote.msg_timestamp.date(), quote.symbol)
        for quote in filter_with_symbol(live_quotes(tables))
    )
    live.assert_heavy_hitters(
        collect_rows(monitoring.heavy_symbols_approx(spark, tables.path)),
        counts,
        0.005,
        0.001,
    )
