"""Expected results for the streaming jobs, computed by brute force over all messages in a single batch."""

from __future__ import annotations

import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.support.compare import group_by_key
from tests.support.plain import (
    is_finite,
    is_valid_price,
    parse_json_lenient,
    live_quotes,
    filter_with_symbol,
    filter_with_valid_price,
    quote_fields,
    parse_payload_records,
    decode_text,
)
from tests.support.tables import Tables

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_time(timestamp: datetime, minutes: int) -> datetime:
    return timestamp - (timestamp - _EPOCH) % timedelta(minutes=minutes)


def expected_quotes_with_lineage(tables: Tables):
    return [
        (*quote.place, quote.msg_timestamp, *quote.fields)
        for quote in live_quotes(tables)
    ]


def expected_latest_quotes(tables: Tables):
    for quotes in group_by_key(
        filter_with_symbol(live_quotes(tables)), lambda quote: quote.symbol
    ).values():
        latest = max(quotes, key=lambda quote: quote.order)
        yield *latest.fields, *latest.order


def expected_current_lists(tables: Tables):
    rows_by_feed = {}
    for message in sorted(
        tables.messages("quotes"),
        key=lambda m: (m.msg_timestamp, m.msg_partition, m.msg_offset),
    ):
        quotes = enumerate(map(quote_fields, parse_payload_records(message.msg_value)))
        rows = [
            (list_pos, message.msg_timestamp, *fields)
            for list_pos, fields in quotes
            if fields[0] is not None
        ]
        clears_list = (
            message.msg_value is None
            or parse_json_lenient(decode_text(message.msg_value)) == []
        )
        if message.msg_key is not None and (rows or clears_list):
            rows_by_feed[decode_text(message.msg_key)] = rows
    return [(feed, *row) for feed, rows in rows_by_feed.items() for row in rows]


def expected_top_movers(tables: Tables):
    valid_quotes = [
        quote
        for quote in filter_with_symbol(live_quotes(tables))
        if is_finite(quote.move)
    ]
    for partition_offset, quotes in group_by_key(
        valid_quotes, lambda quote: quote.place[:2]
    ).items():
        deduplicated = [
            group[0]
            for group in group_by_key(quotes, lambda quote: quote.symbol).values()
        ]
        for side, sign in (("gainer", 1), ("loser", -1)):
            ranked = sorted(
                (quote for quote in deduplicated if quote.move * sign > 0),
                key=lambda quote: -abs(quote.move),
            )
            for rank, quote in enumerate(ranked[:3], 1):
                yield *partition_offset, side, rank, quote.msg_timestamp, quote.symbol, quote.price, quote.move


def rejects(tables: Tables):
    for message in tables.messages("quotes"):
        payload = message.msg_value
        quotes = [quote_fields(record) for record in parse_payload_records(payload)]
        if any(field is not None for quote in quotes for field in quote):
            continue
        if payload is None:
            reason = "no_value"
        elif not payload.strip(b" \t\r\n"):
            reason = "blank"
        elif parse_json_lenient(decode_text(payload)) == []:
            reason = "empty_list"
        else:
            reason = "foreign" if quotes else "unreadable"
        size = None if payload is None else len(payload)
        yield message.msg_partition, message.msg_offset, message.msg_timestamp, size, reason, message.msg_key, payload


def expected_distinct_messages(tables: Tables):
    return {
        (m.topic, m.msg_key, m.msg_timestamp, m.msg_value) for m in tables.messages()
    }


def throughput(tables: Tables):
    windows = group_by_key(
        tables.messages(),
        lambda m: (m.topic, m.msg_partition, floor_time(m.msg_timestamp, 5)),
    )
    for window, messages in windows.items():
        sizes = [len(message.msg_value or b"") for message in messages]
        n_quotes = sum(
            len(parse_payload_records(message.msg_value)) for message in messages
        )
        yield *window, len(messages), sum(m.msg_key is None for m in messages), sum(
            sizes
        ), max(sizes), n_quotes


def expected_price_bars(tables: Tables):
    sorted_quotes = sorted(
        filter_with_valid_price(live_quotes(tables)), key=lambda quote: quote.order
    )
    for bar_key, quotes in group_by_key(
        sorted_quotes, lambda quote: (quote.symbol, floor_time(quote.msg_timestamp, 5))
    ).items():
        prices = [quote.price for quote in quotes]
        yield *bar_key, prices[0], max(prices), min(prices), prices[-1], len(prices)


def sliding_stats(tables: Tables):
    windowed_prices = (
        (
            quote.symbol,
            floor_time(quote.msg_timestamp, 6) - timedelta(minutes=offset_minutes),
            quote.price,
        )
        for quote in filter_with_valid_price(live_quotes(tables))
        for offset_minutes in range(0, 30, 6)
    )
    for window, entries in group_by_key(
        windowed_prices, lambda entry: entry[:2]
    ).items():
        prices = [price for *_, price in entries]
        yield *window, len(prices), statistics.fmean(prices), min(prices), max(
            prices
        ), statistics.pstdev(prices)


def sessions(tables: Tables):
    sorted_quotes = sorted(
        filter_with_symbol(live_quotes(tables)), key=lambda quote: quote.order
    )
    for symbol, quotes in group_by_key(
        sorted_quotes, lambda quote: quote.symbol
    ).items():
        symbol_sessions = []
        for quote in quotes:
            if not symbol_sessions or quote.msg_timestamp - symbol_sessions[-1][
                -1
            ].msg_timestamp > timedelta(minutes=30):
                symbol_sessions.append([])
            symbol_sessions[-1].append(quote)
        for session in symbol_sessions:
            max_abs_change_pct = max(
                (abs(quote.move) for quote in session if is_finite(quote.move)),
                default=None,
            )
            yield symbol, session[0].msg_timestamp, session[-1].msg_timestamp, len(
                session
            ), max_abs_change_pct


def expected_price_changes(tables: Tables):
    latest_by_series = {}
    for quote in sorted(
        filter_with_valid_price(live_quotes(tables)), key=lambda quote: quote.place
    ):
        series_key = (quote.msg_partition, decode_text(quote.msg_key), quote.symbol)
        previous = latest_by_series.get(series_key)
        if quote.msg_key is None or (
            previous and previous.msg_timestamp > quote.msg_timestamp
        ):
            continue
        latest_by_series[series_key] = quote
        if not previous or previous.price != quote.price:
            yield *quote.place, *series_key[
                1:
            ], quote.msg_timestamp, quote.price, previous and previous.price


def expected_enriched_quotes(tables: Tables):
    listings_by_symbol = group_by_key(
        tables["symbol_listings"], lambda listing: listing.symbol
    )
    for quote in live_quotes(tables):
        versions = [
            (v.valid_from, v.listing_id, v.venue, v.sector)
            for v in listings_by_symbol[quote.symbol]
        ]
        listing = max(
            (version for version in versions if version[0] <= quote.msg_timestamp),
            default=(None,) * 4,
        )
        yield *quote.place, quote.msg_timestamp, quote.symbol, quote.price, *listing[1:]


def expected_partner_pairs(tables: Tables):
    main_by_symbol = group_by_key(
        filter_with_valid_price(live_quotes(tables)), lambda quote: quote.symbol
    )
    for quote in filter_with_valid_price(live_quotes(tables, "quotes_partner")):
        window_start = quote.msg_timestamp - timedelta(seconds=360)
        candidates = [
            other
            for other in main_by_symbol[quote.symbol]
            if window_start <= other.msg_timestamp <= quote.msg_timestamp
        ]
        matched = max(candidates, key=lambda other: other.order, default=None)
        matched_fields = (
            (matched.msg_timestamp, matched.price, quote.price / matched.price)
            if matched
            else (None,) * 3
        )
        yield *quote.place, quote.msg_timestamp, quote.symbol, quote.price, *matched_fields


def expected_unconsumed_messages(tables: Tables, consumer_group: str):
    commits = sorted(
        tables["offset_commits"],
        key=lambda commit: (commit.committed_at, commit.commit_id),
    )
    committed_offsets = {
        (c.topic, c.msg_partition): c.next_offset
        for c in commits
        if c.consumer_group == consumer_group
    }
    for m in tables.messages():
        if m.msg_offset >= committed_offsets.get(
            (m.topic, m.msg_partition), m.msg_offset
        ):
            yield m.topic, m.msg_partition, m.msg_offset, m.msg_timestamp, decode_text(
                m.msg_value
            )


def assert_heavy_hitters(
    rows: list[tuple], counts: Counter, min_share: float, max_error: float
) -> None:
    """Assert that `rows` has every (day, symbol) in `counts` reaching `min_share`, and none over `max_error` below it."""
    totals = Counter()
    for (day, _), n in counts.items():
        totals[day] += n
    for day, symbol, estimate, day_total in rows:
        assert day_total == totals[day]
        assert 0 <= estimate - counts[day, symbol] <= max_error * day_total
        assert counts[day, symbol] >= (min_share - max_error) * day_total
    assert {key for key, n in counts.items() if n >= min_share * totals[key[0]]} <= {
        row[:2] for row in rows
    }


def expected_validated_quotes(tables: Tables):
    """Deduplicate messages and yield their quotes as (rejection reason, (symbol, timestamp, price, topic))."""
    for topic in ("quotes", "quotes_otc", "quotes_partner"):
        quotes_by_message = group_by_key(
            live_quotes(tables, topic), lambda quote: quote.place[:2]
        )
        for m in {
            (m.msg_key, m.msg_timestamp, m.msg_value): m for m in tables.messages(topic)
        }.values():
            if not (quotes := quotes_by_message[m.msg_partition, m.msg_offset]):
                yield "no_quotes", None
            for quote in quotes:
                symbol = (quote.symbol or "").strip(" ").encode().upper().decode()
                timestamp = (
                    quote.msg_timestamp
                    if quote.as_of is None
                    else datetime.fromtimestamp(quote.as_of, UTC)
                )
                reason = (
                    "no_symbol"
                    if not symbol
                    else None if is_valid_price(quote.price) else "bad_price"
                )
                yield reason, (symbol, timestamp, quote.price, topic)


def expected_daily_prices(tables: Tables):
    valid_quotes = (
        quote for reason, quote in expected_validated_quotes(tables) if reason is None
    )
    for symbol_day, quotes in group_by_key(
        valid_quotes, lambda quote: (quote[0], quote[1].date())
    ).items():
        _, timestamps, prices, topics = zip(*quotes)
        yield *symbol_day, len(quotes), len(set(topics)), min(prices), max(
            prices
        ), *max(zip(timestamps, prices))


def expected_rate_limited_calls(tables: Tables, daily_quota: int = 250):
    api_keys = {feed.feed_id: feed.api_key for feed in tables["feeds"]}
    call_times_by_key = {}
    window = timedelta(days=1)
    known_feed_calls = (
        call for call in tables["api_responses"] if call.feed_id in api_keys
    )
    for call in sorted(
        known_feed_calls, key=lambda call: (call.requested_at, call.response_id)
    ):
        api_key = api_keys[call.feed_id]
        call_times = call_times_by_key[api_key] = [
            ts
            for ts in call_times_by_key.get(api_key, [])
            if call.requested_at - ts < window
        ]
        if api_key is not None and len(call_times) >= daily_quota:
            yield call.response_id, call.feed_id, False, 0, call_times[
                0
            ] + window, None, None
        else:
            call_times.append(call.requested_at)
            remaining = None if api_key is None else daily_quota - len(call_times)
            yield call.response_id, call.feed_id, True, remaining, None, call.status, call.body
