"""Company name history and entity resolution, derived from archived quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.values import normalize_spaces
from tickloom.operators.components import connected_components
from tickloom.operators.ordered import merge_adjacent
from tickloom.operators.picking import first_per_group
from tickloom.operators.usable import filter_valid_symbols
from tickloom.plans.history import with_quote_date
from tickloom.schemas import ARCHIVE_KEYS
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize, new_scratch_path, store


def name_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's most frequent daily name. A version is valid until the next begins.

    Spaces are normalized and case is preserved. Days without quotes do not end a version.
    """

    def is_same_name(window: WindowSpec) -> Column:
        return F.lag("name").over(window) == F.col("name")

    group_keys = ["symbol", "quote_date"]
    deduplicated = (
        filter_valid_symbols(history).select(*ARCHIVE_KEYS, "symbol", "name").distinct()
    )
    raw_name_counts = with_quote_date(deduplicated).groupBy(*group_keys, "name").count()
    normalized_names = raw_name_counts.groupBy(
        *group_keys, normalize_spaces("name").alias("name")
    ).agg((-F.sum("count")).alias("rarity"))
    daily_names = first_per_group(
        normalized_names.filter("name IS NOT NULL"), group_keys, ["rarity", "name"]
    )
    versions = merge_adjacent(
        daily_names.selectExpr(
            "symbol", "name", "quote_date AS valid_from", "1 AS n_days"
        ),
        ["symbol"],
        ["valid_from"],
        is_same_name,
        {"name": F.min, "valid_from": F.min, "n_days": F.sum},
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("run_no"))
    return versions.withColumn("valid_to", valid_to).selectExpr(
        "symbol",
        "int(run_no) AS version_no",
        "name",
        "valid_from",
        "valid_to",
        "int(n_days) AS n_days",
    )


def link_companies(history: DataFrame) -> DataFrame:
    """Map each normalized symbol to its company: the connected component of symbols linked by shared names.

    Symbols that share a name are linked to the minimum symbol rather than pairwise, so the number
    of edges stays linear even when many symbols have the same name.
    """
    raw_names = history.select("symbol", "name").distinct()
    normalized = raw_names.select(
        F.upper(F.trim("symbol")).alias("symbol"),
        F.lower(normalize_spaces("name")).alias("name"),
    )
    symbol_names = materialize(
        normalized.filter("symbol != ''").distinct(), "carried-names"
    )
    anchors = (
        symbol_names.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("symbol").alias("anchor"))
    )
    edges = symbol_names.join(anchors, "name", "left").selectExpr(
        "symbol", "coalesce(anchor, symbol)"
    )
    companies = connected_components(edges)
    name_counts = (
        anchors.join(companies, F.col("anchor") == F.col("node"))
        .groupBy("component")
        .agg(F.count("*").alias("n_names"))
    )
    return companies.join(name_counts, "component", "left").selectExpr(
        "node AS symbol",
        "component AS company_key",
        "size AS n_symbols",
        "zeroifnull(n_names) AS n_names",
    )


def name_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the versioned company name history of each symbol to `path` or the shared scratch directory."""
    return store(
        name_versions(read_history(spark, data_dir)),
        path or new_scratch_path(spark, "name-versions"),
    )


def company_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by company across share classes, ticker changes and name changes."""
    return link_companies(read_history(spark, data_dir))
