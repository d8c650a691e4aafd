"""Normalization of provider-specific payload formats into a single quote stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import evaluate_once, parse_formatted_number, decode_utf8
from tickloom.operators.records import (
    explode_records,
    flatten_records,
    parse_json_lenient,
)
from tickloom.schemas import (
    MESSAGE_ID_COLUMNS,
    OTC_TOPIC,
    PARTNER_TOPIC,
    QUOTE_SCHEMA,
    QUOTES_TOPIC,
)
from tickloom.streaming.jobs import AppendJob

PARTNER_PAYLOAD_SCHEMA = "asOf BIGINT, data ARRAY<STRUCT<ticker STRING, company STRING, last STRUCT<px STRING, chg STRING, pct STRING>>>"
# Inclusive epoch-second bounds of the years 1 to 9999. An `asOf` outside this range is not a valid timestamp.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Parses payload text into a struct of `as_of` (null if the provider sends no timestamp) and `quotes`.
PayloadParser = Callable[[Column], Column]


def list_format(text: Column) -> Column:
    """Parse a top-level JSON array of quotes."""
    quotes = parse_json_lenient(text, f"ARRAY<STRUCT<{QUOTE_SCHEMA}>>")
    return F.struct(
        F.lit(None).cast("timestamp").alias("as_of"), quotes.alias("quotes")
    )


def partner_format(
    text: Column, valid_seconds: tuple[int, int] = EPOCH_SECONDS_RANGE
) -> Column:
    """Parse a JSON object with an `asOf` timestamp and a `data` array whose numbers are display-formatted strings."""

    def parse_quote(entry: Column) -> Column:
        last = entry["last"]
        return F.struct(
            entry["ticker"].alias("symbol"),
            entry["company"].alias("name"),
            parse_formatted_number(last["chg"]).alias("change"),
            parse_formatted_number(last["px"]).alias("price"),
            parse_formatted_number(last["pct"]).alias("changesPercentage"),
        )

    def parse_snapshot(payload: Column) -> Column:
        as_of = F.timestamp_seconds(
            F.when(payload["asOf"].between(*valid_seconds), payload["asOf"])
        )
        return F.struct(
            as_of.alias("as_of"),
            F.transform(payload["data"], parse_quote).alias("quotes"),
        )

    return evaluate_once(
        parse_json_lenient(text, PARTNER_PAYLOAD_SCHEMA), parse_snapshot
    )


PARSERS_BY_TOPIC: Mapping[str, PayloadParser] = {
    QUOTES_TOPIC: list_format,
    OTC_TOPIC: list_format,
    PARTNER_TOPIC: partner_format,
}


def parse_provider_quotes(
    messages: DataFrame,
    parsers: Mapping[str, PayloadParser] = PARSERS_BY_TOPIC,
    keep: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Parse messages into quotes in a single pass, using each topic's parser from `parsers`.

    Rows keep their source metadata. `quote_ts` is the provider's timestamp, falling back to the message's.
    With `keep_empty`, a message without quotes produces one row with a null `list_pos`.
    """
    text = decode_utf8("msg_value")
    snapshot = F.coalesce(
        *(
            F.when(F.col("topic") == topic, parser(text))
            for topic, parser in parsers.items()
        )
    )
    # The `inline` generator stops the optimizer from parsing the payload separately for `as_of` and `quotes`.
    snapshots = messages.select("*", F.inline(F.array(snapshot)))
    timestamped = snapshots.withColumn("quote_ts", F.coalesce("as_of", "msg_timestamp"))
    keep = [*keep, *MESSAGE_ID_COLUMNS, "list_pos", "msg_timestamp", "quote_ts"]
    return flatten_records(
        explode_records(timestamped, "quotes", keep, keep_empty), keep=keep
    )


class MergedQuotes(AppendJob):
    """Consume all provider topics in a single stream and append their quotes to one table."""

    topics = tuple(PARSERS_BY_TOPIC)
    schema = f"topic STRING, msg_partition INT, msg_offset BIGINT, list_pos INT, quote_ts TIMESTAMP, {QUOTE_SCHEMA}"

    def prepare(self, source: DataFrame) -> DataFrame:
        return parse_provider_quotes(source).drop("msg_timestamp")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes from all providers in a common schema, each with its topic, offset and timestamp."""
    return MergedQuotes.over_stored_topics(spark, data_dir)
