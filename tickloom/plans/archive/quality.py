"""Data quality checks and outlier detection for archived quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.values import is_finite, is_valid_price
from tickloom.operators.lookups import lookup_join
from tickloom.operators.quantiles import compute_medians
from tickloom.plans.history import with_quote_date, get_ticks
from tickloom.schemas import ARCHIVE_KEYS, SNAPSHOT_KEYS
from tickloom.sources.tables import read_history
from tickloom.workspace import (
    repartition_by_row_count,
    materialize,
    new_scratch_path,
    store,
)

PERCENT_TOLERANCE = 0.01
_SYMBOL_PATTERN = r"\A[A-Z0-9.-]+\z"
# A full quote is about twice as wide as a narrow row and is sorted three times: by position, symbol and `verdict`.
_QUOTE_WEIGHT = 2 * 3


def quote_checks() -> dict[str, Column]:
    """Map each check name to its failure condition, evaluated on deduplicated archive rows."""
    bad_price = ~is_valid_price("price")
    bad_change = ~(is_finite("change") & is_finite("changes_percentage"))
    previous_close = F.col("price") - F.col("change")
    implied_percentage = F.try_divide(F.col("change") * 100, previous_close)
    is_inconsistent = (previous_close <= 0) | (
        F.abs(F.col("changes_percentage") - implied_percentage) > PERCENT_TOLERANCE
    )
    first_position = F.min("list_pos").over(
        Window.partitionBy(*SNAPSHOT_KEYS, "symbol")
    )
    return {
        "bad_symbol": F.isnull("symbol") | ~F.col("symbol").rlike(_SYMBOL_PATTERN),
        "no_name": F.isnull("name") | (F.trim("name") == ""),
        "bad_price": bad_price,
        "bad_change": bad_change,
        "percent_mismatch": ~bad_price & ~bad_change & is_inconsistent,
        "symbol_repeated": F.isnotnull("symbol") & (F.col("list_pos") > first_position),
    }


def with_failed_checks(history: DataFrame) -> DataFrame:
    """Deduplicate the rows and add `faults`, the names of the checks that each row fails.

    Replayed rows and repeated symbols both occur within a snapshot, so one shuffle by snapshot finds both.
    """
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in quote_checks().items())
    )
    by_snapshot = repartition_by_row_count(
        history, *SNAPSHOT_KEYS, weight=_QUOTE_WEIGHT
    )
    return by_snapshot.dropDuplicates(list(ARCHIVE_KEYS)).withColumn(
        "faults", F.array_compact(failed_checks)
    )


def validate(history: DataFrame, path: str) -> DataFrame:
    """Write `path/verdict=clean` and `path/verdict=quarantined` in one pass, and return one row per failed check."""
    validated = with_failed_checks(history).withColumn(
        "verdict", F.expr("IF(array_size(faults) = 0, 'clean', 'quarantined')")
    )
    quarantined = store(validated, path, partition_by=["verdict"]).filter(
        "verdict = 'quarantined'"
    )
    return quarantined.select(
        *ARCHIVE_KEYS, F.explode("faults").alias("fault"), "symbol"
    )


def find_spikes(
    history: DataFrame, factor: float = 2.0, min_quotes: int = 5
) -> DataFrame:
    """Find prices that differ from their symbol's exact daily median by a ratio greater than `factor`.

    A spike is possible only when the day's max/min price ratio exceeds `factor`, which is cheap to
    check. Deduplication and median calculation run only on those few days.
    """
    group_keys = ["symbol", "quote_date"]
    quotes = with_quote_date(get_ticks(history))
    daily_ranges = quotes.groupBy(*group_keys).agg(
        (F.max("price") > F.min("price") * factor).alias("is_wide")
    )
    wide_range_quotes = lookup_join(
        quotes,
        daily_ranges.filter("is_wide"),
        group_keys,
        salt=ARCHIVE_KEYS,
        how="left_semi",
    )
    candidates = materialize(wide_range_quotes.distinct(), "suspect-days")
    medians = compute_medians(candidates, group_keys, "price").filter(
        F.col("n_values") >= min_quotes
    )
    return (
        lookup_join(candidates, medians, group_keys, salt=ARCHIVE_KEYS)
        .filter(
            ~F.col("price").between(F.col("median") / factor, F.col("median") * factor)
        )
        .selectExpr(
            *ARCHIVE_KEYS,
            "symbol",
            "price",
            "median AS median_price",
            "n_values AS n_quotes",
        )
    )


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid or inconsistent values in the archive, one row per failed check."""
    return validate(read_history(spark, data_dir), new_scratch_path(spark, "validated"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bad ticks, such as misplaced decimal points, priced above twice or below half the symbol's daily median."""
    return find_spikes(read_history(spark, data_dir))
