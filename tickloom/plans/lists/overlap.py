"""Symbol co-occurrence and similarity between feeds' symbol sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.ordered import RunningAggregate, with_running_aggregates
from tickloom.operators.pairs import find_frequent_pairs, find_similar_sets
from tickloom.operators.usable import filter_valid_symbols
from tickloom.plans.history import get_list_snapshots, snapshot_ordering
from tickloom.schemas import SNAPSHOT_KEYS
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize


def find_co_listed(history: DataFrame, min_snapshots: int = 20) -> DataFrame:
    """Find symbol pairs that co-occur in at least `min_snapshots` snapshots, and compute their `lift`.

    Lists change little between polls, so each block of 64 snapshots of a feed is packed into one
    bitmap per symbol. Pairs are counted from the bitmaps instead of being enumerated per snapshot.
    """
    snapshots = materialize(
        with_running_aggregates(
            get_list_snapshots(history),
            snapshot_ordering(),
            number=RunningAggregate.count(),
        ),
        "snapshots",
    )
    bitmaps = (
        filter_valid_symbols(history)
        .join(snapshots, list(SNAPSHOT_KEYS))
        .groupBy(
            "feed_id", F.expr("number DIV 64 AS block"), F.col("symbol").alias("item")
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS bits"))
    )
    pairs = find_frequent_pairs(
        materialize(bitmaps, "presence"), ["feed_id", "block"], min_snapshots
    )
    lift = (
        F.col("n_both")
        * float(snapshots.count())
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.withColumnsRenamed(
        {"item_a": "symbol_a", "item_b": "symbol_b"}
    ).withColumn("lift", lift)


def find_similar_feeds(history: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Find feed pairs whose all-time symbol sets have a Jaccard similarity of at least `min_similarity`."""
    feed_symbols = (
        filter_valid_symbols(history)
        .selectExpr("feed_id AS owner", "symbol AS item")
        .distinct()
    )
    pairs = find_similar_sets(
        materialize(feed_symbols, "covered-symbols"), min_similarity
    )
    return pairs.withColumnsRenamed({"owner_a": "feed_a", "owner_b": "feed_b"})


def co_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring symbol pairs and their lift."""
    return find_co_listed(read_history(spark, data_dir))


def similar_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed pairs with largely the same symbols, where one feed could be dropped to save API calls."""
    return find_similar_feeds(read_history(spark, data_dir))
