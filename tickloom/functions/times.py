"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
# Weekday trading hours, in seconds after midnight UTC.
MARKET_OPENS = 13 * HOUR + 30 * MINUTE
MARKET_CLOSES = 20 * HOUR


def time_slot(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing `timestamp`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def slot_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the tumbling window containing `timestamp`."""
    return F.timestamp_seconds(time_slot(timestamp, window_seconds) * window_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(timestamp, DAY))


def utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add an exact number of seconds to `timestamp`, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def is_market_open(timestamp: Column | str) -> Column:
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY)
    return (F.weekday(utc_date(timestamp)) < 5) & second_of_day.between(
        MARKET_OPENS, MARKET_CLOSES - 1
    )
