"""Validation and conversion expressions for numeric and text fields in quotes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))%?\z"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def null_unless(condition: Column, value: Column | str) -> Column:
    """Return `value` where `condition` is true, otherwise null."""
    return F.when(condition, as_column(value))


def is_finite(value: Column | str) -> Column:
    """Return true unless `value` is null, NaN or infinite. Never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def is_valid_price(price: Column | str) -> Column:
    """Return whether `price` is finite and positive. Never null."""
    return is_finite(price) & (as_column(price) > 0)


def sum_valid_prices(price: Column | str) -> Column:
    """Aggregate function: return the sum of valid prices, or 0 if there are none."""
    return F.coalesce(F.sum(null_unless(is_valid_price(price), price)), F.lit(0.0))


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether the values differ. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def normalize_spaces(text: Column | str) -> Column:
    """Trim `text` and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(text), " {2,}", " "), F.lit(""))


def parse_formatted_number(text: Column | str) -> Column:
    """Parse text such as `1,204.50` or `+0.40%` as a double. Return null for anything else, such as `n/a`."""
    return F.regexp_extract(F.translate(text, ",", ""), _DECIMAL_PATTERN, 1).try_cast(
        "double"
    )


def digest(*cols: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest of string or binary columns, distinguishing null from empty. Never null."""
    hashes = (F.coalesce(F.sha2(col, 256), F.lit("null")) for col in cols)
    return F.unhex(F.sha2(F.concat_ws(",", *hashes), 256))
