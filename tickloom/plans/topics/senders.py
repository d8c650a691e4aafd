"""Producer diagnostics derived from messages: key distribution across partitions, and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, seconds_between
from tickloom.functions.values import evaluate_once, null_unless, decode_utf8
from tickloom.operators.quantiles import compute_medians
from tickloom.schemas import PARTITION_KEYS, PARTNER_TOPIC
from tickloom.sources.brokers import open_stored_broker
from tickloom.streaming.providers import partner_format
from tickloom.workspace import materialize


def compute_key_distribution(messages: DataFrame) -> DataFrame:
    """Count messages per topic, key and partition, with their share of the partition and the key's `n_partitions`.

    A large share identifies the key causing a hot partition. A key that spans several partitions has no
    ordering guarantee. Keyless messages are counted under a null key.
    """
    key_counts = messages.groupBy(*PARTITION_KEYS, "msg_key").agg(
        F.count("*").alias("n_messages")
    )
    # Wrap the key in a struct to make the join null-safe.
    key_counts = key_counts.withColumn("sender", F.struct("topic", "msg_key"))
    partition_totals = key_counts.groupBy(*PARTITION_KEYS).agg(
        F.sum("n_messages").alias("in_partition")
    )
    partitions_per_key = key_counts.groupBy("sender").agg(
        F.count("*").alias("n_partitions")
    )
    return (
        key_counts.join(partitions_per_key, "sender")
        .join(partition_totals, list(PARTITION_KEYS))
        .select(
            *PARTITION_KEYS,
            decode_utf8("msg_key").alias("key_text"),
            "n_messages",
            F.expr("n_messages / in_partition AS partition_share"),
            "n_partitions",
        )
    )


def compute_feed_delays(
    partner_messages: DataFrame, tolerance_seconds: int = MINUTE
) -> DataFrame:
    """Compute each partner feed's median and max delay from `as_of` to request time, flagging medians over tolerance.

    Only parseable snapshots are included. A truncated one may still have a timestamp, but yields no prices.
    """
    snapshot = partner_format(decode_utf8("msg_value"))
    as_of = evaluate_once(
        snapshot,
        lambda parsed: null_unless(parsed["quotes"].isNotNull(), parsed["as_of"]),
    )
    delay = seconds_between(as_of, "msg_timestamp").alias("delay")
    delays = materialize(
        partner_messages.select(decode_utf8("msg_key").alias("feed_name"), delay),
        "delays",
    ).dropna()
    max_delays = delays.groupBy("feed_name").agg(
        F.max("delay").alias("max_delay_seconds")
    )
    return (
        compute_medians(delays, ["feed_name"], "delay")
        .toDF("feed_name", "n_messages", "median_delay_seconds")
        .join(max_delays, "feed_name")
        .withColumn("runs_behind", F.col("median_delay_seconds") > tolerance_seconds)
    )


def key_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys dominate a partition and which span several partitions."""
    return compute_key_distribution(open_stored_broker(spark, data_dir).scan())


def partner_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which partner feeds deliver delayed prices, and the size of the delay."""
    return compute_feed_delays(open_stored_broker(spark, data_dir).scan(PARTNER_TOPIC))
