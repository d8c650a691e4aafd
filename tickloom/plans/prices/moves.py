"""Sector rollups, market betas and pairwise correlations of daily moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.values import has_multiple_values
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import find_correlated_pairs
from tickloom.operators.ordered import as_of_join
from tickloom.operators.usable import filter_valid_moves
from tickloom.plans.history import daily_moves
from tickloom.sources.tables import read_history, read_table
from tickloom.workspace import materialize

MIN_DAYS = 10


def roll_up_sectors(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate daily moves at sector, venue and day grain, using the listing version valid as of each quote."""
    versions = listings.select("symbol", "valid_from", "listing_id", "venue", "sector")
    moves = materialize(daily_moves(history), "daily-moves")
    levels = ["quote_date", "venue", "sector"]
    return (
        as_of_join(moves, versions, ["symbol"], "snapshot_ts", "valid_from")
        .fillna("unknown", ["venue", "sector"])
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'sector' WHEN 1 THEN 'venue' ELSE 'day' END AS grain"
            ),
            F.expr("count(*) AS n_symbols"),
            F.expr("count_if(move > 0) AS advancers"),
            F.expr("count_if(move < 0) AS decliners"),
            F.expr("avg(move) AS mean_move"),
        )
        .fillna("ALL", ["venue", "sector"])
        .select("grain", *levels, "n_symbols", "advancers", "decliners", "mean_move")
    )


def fit_betas(history: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Fit a least squares regression of each symbol's daily moves on the market move (the mean across symbols)."""
    moves = daily_moves(history)
    market = moves.groupBy("quote_date").agg(F.avg("move").alias("market"))
    slope = F.when(
        has_multiple_values("move"),
        F.try_divide(F.covar_pop("move", "market"), F.var_pop("market")),
    ).otherwise(0.0)
    beta = F.when(has_multiple_values("market"), slope)
    r_squared = F.when(
        has_multiple_values("move"),
        F.try_divide(beta * F.covar_pop("move", "market"), F.var_pop("move")),
    )
    return (
        moves.join(market, "quote_date")
        .groupBy("symbol")
        .agg(
            F.expr("int(count(*)) AS n_days"),
            beta.alias("beta"),
            (F.avg("move") - beta * F.avg("market")).alias("alpha"),
            r_squared.alias("r_squared"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def correlate_within_feeds(
    history: DataFrame, min_days: int = MIN_DAYS, min_correlation: float | None = None
) -> DataFrame:
    """Correlate the daily moves of symbols that share a feed over their common days, requiring at least `min_days`."""
    series = (
        daily_moves(history)
        .groupBy("symbol")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("quote_date").alias("day"), "move")
            ).alias("days")
        )
        .filter(F.array_size("days") >= min_days)
    )
    feed_series = (
        filter_valid_moves(history)
        .select("feed_id", "symbol")
        .distinct()
        .join(series, "symbol")
    )
    members = feed_series.selectExpr(
        "feed_id AS owner", "symbol AS item", "days.day AS steps", "days.move AS values"
    )
    pairs = find_correlated_pairs(
        materialize(members, "followed-series"), min_days, min_correlation
    )
    return pairs.toDF("symbol_a", "symbol_b", "n_days", "correlation")


def group_comoving(history: DataFrame, min_correlation: float = 0.7) -> DataFrame:
    """Return the connected component and degree of each symbol in the graph of strongly correlated pairs."""
    correlated_pairs = correlate_within_feeds(history, min_correlation=min_correlation)
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"), "strong-links")
    degrees = (
        edges.selectExpr("explode(array(symbol_a, symbol_b)) AS node")
        .groupBy("node")
        .count()
    )
    return (
        connected_components(edges)
        .join(degrees, "node")
        .selectExpr(
            "node AS symbol",
            "component AS group_key",
            "size AS group_size",
            "count AS n_links",
        )
    )


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily moves by venue and sector, with subtotals."""
    return roll_up_sectors(
        read_history(spark, data_dir), read_table(spark, data_dir, "symbol_listings")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from its daily moves."""
    return fit_betas(read_history(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily moves between symbols in the same feed."""
    return correlate_within_feeds(read_history(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols that are linked by strong correlation, directly or transitively."""
    return group_comoving(read_history(spark, data_dir))
