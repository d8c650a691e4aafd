"""Generators for small edge-case tables with frequent ties, boundary timestamps, one hot key and malformed values.

All data is synthetic, including the API keys and the deliberately corrupted payloads.
"""

from __future__ import annotations

import json
import math
from itertools import count
from pathlib import Path
from random import Random

from tests.support.tables import Tables, at, write_tables

SYMBOLS = ["HOT"] * 6 + [
    "AAA",
    "BBB",
    "BRK.B",
    "FLAT",
    "aaa",
    " AAA",
    "",
    "Ａ",
    "\U0001f4c8",
    "AAA\n",
    None,
]
NAMES = [
    "Alpha Ltd",
    " Alpha  Ltd ",
    "ALPHA LTD",
    "Éclair",
    "éclair",
    'Say "hi", {ok}]',
    "O'Neil",
    "",
    "  ",
    None,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
# Time steps that fall on, just before and just after bar, window, gap and day boundaries.
TIME_STEPS_SECONDS = [
    0,
    0,
    1e-6,
    5,
    15,
    299.999999,
    300,
    360,
    360.000001,
    900,
    1800,
    1800.000001,
    3600,
    7200,
]
FEEDS = [
    (1, "main", "quotes", "https://api.invalid/a", "made-up-key", 5),
    (2, "second", "quotes", "https://api.invalid/b?limit=3", "made-up-key", 600),
    (3, "für/alle", "quotes", "https://api.invalid/c", None, None),
    (4, "otc", "quotes_otc", "https://api.invalid/a", "", 0),
    (5, "partner", "quotes_partner", "https://api.invalid/p", "Made-Up-Key", -1),
    (
        -6,
        "never heard",
        "quotes",
        "https://api.invalid/n",
        "other made-up key",
        2**31 - 1,
    ),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" \t\r\n",
        b"plain words",
        b"42",
        b"null",
        b"true",
        b'"text"',
        b"-Infinity",
        b"[]",
        b" [ ] ",
        b"{}",
    ),
    *(
        b"[null]",
        b"[{}]",
        b"[1, 2]",
        b"[[]]",
        b'{"ping": "x"}',
        b"1,2",
        b"1] tail",
        b"[] []",
        b"[",
        b"\xff\xfe",
    ),
    b'{"error": {"code": 429, "message": " slow\\ndown "}}',
    b'{"error": {"code": 4.0, "message": 7}, "error": {"code": 99999999999999999999, "message": "last"}}',
    b'{"symbol": "LONE", "price": 3}',
    b'[{"symbol": "AAA", "price": 1, "price": 2.5, "Price": 9}]',
    b'[{"symbol": 7, "name": {"a": [1, true]}, "price": "1.5", "change": "NaN"}, null, {"symbol": "BBB"}]',
    b'[{"symbol": "HOT", "price": NaN, "changesPercentage": Infinity}] sent again',
    b"[{'symbol': 'HOT', 'name': 'a \"b\" ]', 'price': 12}]",
    b'[{"symbol": "AAA", "name": "Caf\xff", "price": 4}]',
    b'[{"symbol": "AAA", "price": 1}, 5, "x", null, [{"symbol": "INNER"}], {"symbol": "BBB", "name": "}],"}]',
    b'[{"symbol": "AAA", "venue": {"code": "X"}}, {"symbol": "CUT", "venue": {"code": "Y"}',
    b' [{"symbol": "AAA"}',
    b'[{"symbol": "AAA"} {"symbol": "NO COMMA"}]',
    b'[{"symbol": "AAA"}, oops, {"symbol": "AFTER"}]',
    b'[{"symbol": "AAA"}, {"symbol" "X"}, {"symbol": "AFTER"}]',
    b'[{"symbol": "AAA"}, 1] , {"symbol": "OUTSIDE"}',
    b"[{'symbol': 'A\"', 'price': NaN}, {\"name\": \"cut }, {} off",
    b'[{"symbol": "AAA", "volume": 1.5, "halted": "no", "tags": "x", "venue": [1], "price": 2}]',
    b'[{"symbol": "BBB", "volume": 9007199254740993, "halted": true, "tags": ["a", null], '
    b'"venue": {"code": "V", "lot": 1e2}}]',
    b'[{"venue": {"lot": 100, "code": "W", "deep": [[{"": null}]]}, "a.b": 1, "a": {"b": 2}, "": 0, "nil": null}]',
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> Tables:
    rng = Random(seed)
    calls = list(_generate_api_calls(rng))
    messages = list(_generate_messages(rng, calls))
    return write_tables(
        folder,
        feeds=FEEDS,
        api_responses=calls,
        topic_messages=rng.sample(messages, len(messages)),
        typed_files=_generate_typed_files(),
        offset_commits=_generate_offset_commits(rng, messages),
        quote_history=_generate_quote_history(rng, messages),
        symbol_listings=_generate_listings(rng),
        alert_rules=_generate_alert_rules(rng),
    )


def _generate_quote(rng: Random, drift: float = 0.0) -> tuple:
    symbol = rng.choice(SYMBOLS)
    price = rng.choice([10.0, 10.0, 10.5, 11.0, 12.0, 20.0, 5.0, 105.0])
    change_pct = rng.choice([-2.0, -1.0, 0.0, 1.0, 2.5]) + (
        drift if symbol in ("HOT", "AAA", "BBB") else 0
    )
    if symbol == "FLAT":
        price, change_pct = 0.1, 0.1
    numeric_fields = [price - price / (1 + change_pct / 100), price, change_pct]
    if rng.random() < 0.15:
        numeric_fields[rng.randrange(3)] = rng.choice(
            EDGE_CASE_NUMBERS[:4] if symbol == "FLAT" else EDGE_CASE_NUMBERS
        )
    name = (
        rng.choice(NAMES)
        if symbol in ("AAA", "BBB", " AAA")
        else rng.choice([f"{symbol} plc", None])
    )
    return symbol, name, *numeric_fields


def _generate_payload(rng: Random, topic: str) -> bytes | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_PAYLOADS)
    quotes = [_generate_quote(rng) for _ in range(rng.choice([1, 3, 12]))]
    if topic != "quotes_partner":
        field_names = ("symbol", "name", "change", "price", "changesPercentage")
        return json.dumps(
            [dict(zip(field_names, quote)) for quote in quotes], ensure_ascii=False
        ).encode()
    raw_values = [
        "1,204.50",
        "+0.40%",
        "-3",
        "10",
        "10.5",
        "n/a",
        "1e3",
        "5%%",
        " 7",
        "",
        "NaN",
        None,
        12,
    ]
    data = [
        {
            "ticker": symbol,
            "company": name,
            "last": {field: rng.choice(raw_values) for field in ("px", "chg", "pct")},
        }
        for symbol, name, *_ in quotes
    ]
    data += rng.choice([[], [], [None], [{"ticker": "HOT", "last": "none"}]])
    return json.dumps(
        {"asOf": rng.choice([1743500000, 0, None, "soon"]), "data": data}
    ).encode()


def _generate_api_calls(rng: Random):
    response_ids = iter(rng.sample(range(10_000), 10_000))
    for run_id, feed_id in enumerate([1] * 14 + [2, 2, 2, 3, 4, 5, 5, 99]):
        seconds = rng.choice([0, 43_200, 86_400])
        for poll_no in rng.sample(range(12), rng.choice([1, 11, 12, 12])):
            for attempt in range(1, rng.choice([2, 2, 3, 4, 6])):
                seconds += rng.choice(TIME_STEPS_SECONDS[:8])
                status = rng.choice([200] * 6 + [None, 429, 500, 599, 404, 600])
                body = _generate_payload(
                    rng, "quotes_partner" if feed_id == 5 else "quotes"
                )
                text = None if body is None else body.decode(errors="replace")
                elapsed = rng.choice(
                    [None, -1, 0, 7, 7, 1000, 1001, rng.randrange(5000)]
                )
                yield next(response_ids), feed_id, run_id, poll_no, attempt, at(
                    seconds
                ), elapsed, status, text


def _generate_messages(rng: Random, calls: list):
    feeds = {feed_id: (name.encode(), topic) for feed_id, name, topic, *_ in FEEDS}
    publish_events = [
        (*feeds[call[1]], call[5]) for call in calls[::3] if call[1] in feeds
    ]
    for start in (-7200, 50_400, 84_600):
        for key, topic in [
            *list(feeds.values())[:5],
            feeds[1],
            (None, "quotes"),
            (b"\xff", "quotes"),
            (b"", "misc"),
        ]:
            seconds = start
            for _ in range(8):
                seconds += rng.choice(TIME_STEPS_SECONDS)
                publish_events.append((key, topic, at(seconds)))
    messages = [
        (key, _generate_payload(rng, topic), topic, timestamp)
        for key, topic, timestamp in publish_events
    ]
    messages += [
        (b"second", payload, "quotes", at(3600 * rng.randrange(30)))
        for payload in EDGE_CASE_PAYLOADS
    ]
    messages.append(
        (
            b"partner",
            b'{"asOf": 1, "data": [{"ticker": "CUT", "last": ',
            "quotes_partner",
            at(),
        )
    )
    messages += [
        (key, value, topic, at(hours=rng.randrange(30)))
        for key, value, topic, _ in messages[:3] * 8
    ]
    messages += rng.choices(messages, k=40) + [messages[0]] * 20
    messages.sort(
        key=lambda message: message[3].timestamp() + rng.choice([0, 0, 0, 400, 90_000])
    )
    offsets = {}
    for key, value, topic, timestamp in messages:
        partition = rng.choice([0, 0, 0, 1, 7])
        offset = offsets.get((topic, partition), partition * 2**31) + rng.choice(
            [1, 1, 1, 1, 2, 9000]
        )
        offsets[topic, partition] = offset
        yield key, value, topic, partition, offset, timestamp, 0


def _generate_typed_files():
    lines = [
        payload.decode(errors="replace") for payload in EDGE_CASE_PAYLOADS if payload
    ]
    contents = [
        None,
        "\ufeffa",
        "",
        "\n",
        "\r",
        "a",
        "a\n\n",
        " a \r\nb\rc\n\r",
        "x y\x0bz\x85",
        "\n".join(lines),
    ]
    return [
        (file_id, "same name.txt", content) for file_id, content in enumerate(contents)
    ]


def _generate_offset_commits(rng: Random, messages: list):
    for commit_id in range(70):
        _, _, topic, partition, offset, *_ = rng.choice(messages + messages[-12:] * 30)
        consumer_group = rng.choice(
            ["archiver", "archiver", "Archiver", "dashboard", "", f"once-{commit_id}"]
        )
        next_offset = offset + rng.choice([0, 1, 1, 2, -(10**7), 10**7])
        yield commit_id, consumer_group, rng.choice(
            [topic] * 9 + ["gone"]
        ), partition, next_offset, at(rng.randrange(3))


def _generate_quote_history(rng: Random, messages: list):
    snapshots = {}
    for day in [*range(-29, -17), *range(-12, -7), -4, -3, -1]:
        drift = rng.uniform(-6, 6)
        for feed_id in (1, 1, 2, 3, 77):
            seconds = rng.choice([0, 48_600, 82_800])
            for _ in range(3):
                seconds += rng.choice(TIME_STEPS_SECONDS)
                size = rng.choice([1, 6, 14])
                snapshots[feed_id, at(seconds, days=day)] = [
                    _generate_quote(rng, drift) for _ in range(size)
                ]
    snapshots[1, at(days=-2)] = [(None,) * 5]
    for minutes in (-10, 0, 5, 10, 20, 30, 31, 32, 380, 385, 389, 390):
        price = {20: 11.0, 380: 12.0, 385: 12.0, 389: 12.0, 390: 12.0}.get(
            minutes, 10.0
        )
        snapshots[78, at(48_600 + 60 * minutes, days=-5)] = [
            ("AAA", None, 0.0, price, 0.0)
        ]
    snapshots[3, at(days=-2)] = [
        (f"NUL\0{suffix}", suffix, 0.0, price, 0.0)
        for suffix, price in (("A", 1.0), ("B", 9.0))
    ]
    # Cover a timestamp that is centuries off, plus the two ambiguous DST hours in the test time zone.
    for timestamp in (
        at(-1e-6, days=-200_000),
        at(hours=13, days=4),
        at(hours=14, days=4),
    ):
        snapshots[2, timestamp] = [("HOT", "HOT plc", -0.0, 10.0, -0.0)]
    for key, value, topic, _, _, timestamp, _ in messages[:60]:
        if key == b"main" and value not in EDGE_CASE_PAYLOADS:
            quotes = [tuple(record.values()) for record in json.loads(value)]
            snapshots[1, timestamp] = [
                *quotes[:2],
                _generate_quote(rng),
                _generate_quote(rng),
            ]
    rows = []
    for (feed_id, timestamp), quotes in snapshots.items():
        stored_at = timestamp + (at(days=rng.choice([0, 0, 0, 1, 8])) - at())
        snapshot_rows = [
            (feed_id, timestamp, list_pos, *quote, stored_at)
            for list_pos, quote in enumerate(quotes)
        ]
        rows += snapshot_rows * rng.choice([1, 1, 1, 2])
    rows += rows[:1] * 200
    return rng.sample(rows, len(rows))


def _generate_listings(rng: Random):
    timestamps = [
        at(1e-6, days=-400),
        at(48_600, days=-20),
        at(days=-10),
        at(),
        at(50_400),
        at(50_760),
        at(days=400),
    ]
    for listing_id in rng.sample(range(1000), 40):
        venue = rng.choice(["X", "ALL", "unknown", None])
        sector = rng.choice(["Energy", "", None])
        yield listing_id, rng.choice(SYMBOLS[:-3]), rng.choice(
            timestamps
        ), venue, sector


def _generate_alert_rules(rng: Random):
    rule_ids = count()
    for _ in range(150):
        start = at(
            rng.choice([0, 48_600, 82_800]) + rng.choice(TIME_STEPS_SECONDS),
            days=rng.randrange(-30, 0),
        )
        end = rng.choice(
            [
                None,
                start
                + (at(rng.choice([-5, *TIME_STEPS_SECONDS, 86_400, 400_000])) - at()),
            ]
        )
        threshold = rng.choice(
            [5.0, 10.0, 10.5, 12.0, 20.0, 105.0, 1e6, *EDGE_CASE_NUMBERS]
        )
        rule = (
            rng.choice(SYMBOLS[:-1]),
            rng.choice(["above", "below"] * 4 + ["ABOVE"]),
            threshold,
            start,
            end,
        )
        for _ in range(rng.choice([1, 1, 2])):
            yield next(rule_ids), *rule
