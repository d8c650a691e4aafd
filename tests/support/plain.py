"""Pure-Python reference implementation of payload parsing, used to verify Spark's results."""

from __future__ import annotations

import json
import re
from functools import cache
from types import SimpleNamespace

from tests.support.tables import Tables

INVALID = object()
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
_QUOTED_STRING_PATTERN = re.compile(
    r""""(?:[^"\\]|\\.)*+"|'((?:[^'\\]|\\.)*+)'""", re.DOTALL
)


def decode_text(data: bytes | None) -> str | None:
    return None if data is None else data.decode(errors="replace")


def get_json_type(value) -> str:
    return JSON_TYPE_NAMES.get(type(value), "null")


def parse_json_strict(text: str | bytes | None):
    """Parse the text as exactly one JSON value. Return INVALID on failure."""
    try:
        return json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return INVALID


def parse_json_lenient(text: str | None):
    """Parse the first JSON value in the text, allowing single quotes. Return INVALID on failure."""

    def normalize_quotes(match: re.Match) -> str:
        if match[1] is None:
            return match[0]
        return '"' + re.sub(r'(?<!\\)"', r'\\"', match[1]).replace("\\'", "'") + '"'

    try:
        return json.JSONDecoder().raw_decode(
            _QUOTED_STRING_PATTERN.sub(normalize_quotes, text or "").lstrip(" \t\r\n")
        )[0]
    except ValueError:
        return INVALID


def extract_records(value) -> list[dict]:
    elements = [value] if isinstance(value, dict) else value
    if isinstance(elements, list) and all(
        element is None or isinstance(element, dict) for element in elements
    ):
        return [element or {} for element in elements]
    return []


def parse_payload_records(payload: bytes | None) -> list[dict]:
    return extract_records(parse_json_lenient(decode_text(payload)))


def as_text(value) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def as_double(value) -> float | None:
    return (
        float(value)
        if type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")
        else None
    )


def as_integer(value, bits: int = 64) -> int | None:
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def quote_fields(record: dict) -> tuple:
    text_fields = (as_text(record.get(name)) for name in ("symbol", "name"))
    return *text_fields, *(
        as_double(record.get(name)) for name in ("change", "price", "changesPercentage")
    )


def partner_fields(record: dict) -> tuple:
    def parse_number(value) -> float | None:
        text = (as_text(value) or "").replace(",", "").removesuffix("%")
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
            else None
        )

    last = record.get("last") if isinstance(record.get("last"), dict) else {}
    text_fields = (as_text(record.get(name)) for name in ("ticker", "company"))
    return *text_fields, *(
        parse_number(last.get(name)) for name in ("chg", "px", "pct")
    )


@cache
def live_quotes(tables: Tables, topic: str = "quotes") -> list[SimpleNamespace]:
    """Return every quote on a topic with its message columns, parsed `fields` and `order` sort key."""
    quotes = []
    for message in tables.messages(topic):
        value = parse_json_lenient(decode_text(message.msg_value))
        as_of = None
        if topic != "quotes_partner":
            parsed_records = map(quote_fields, extract_records(value))
        elif isinstance(value, dict) and isinstance(value.get("data"), list):
            parsed_records = map(partner_fields, extract_records(value["data"]))
            as_of = as_integer(value.get("asOf"))
        else:
            continue
        for list_pos, fields in enumerate(parsed_records):
            quote = SimpleNamespace(
                **vars(message), list_pos=list_pos, fields=fields, as_of=as_of
            )
            quote.symbol, _, _, quote.price, quote.move = fields
            quote.place = (message.msg_partition, message.msg_offset, list_pos)
            quote.order = (message.msg_timestamp, *quote.place)
            quotes.append(quote)
    return quotes


def is_finite(number: float | None) -> bool:
    return number is not None and abs(number) < float("inf")


def is_valid_price(price: float | None) -> bool:
    return is_finite(price) and price > 0


def filter_with_symbol(quotes: list) -> list:
    return [quote for quote in quotes if quote.symbol is not None]


def filter_with_valid_price(quotes: list) -> list:
    return [
        quote for quote in filter_with_symbol(quotes) if is_valid_price(quote.price)
    ]
