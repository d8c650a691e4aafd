"""Daily close series. Each symbol has one row per day, so window partitions stay small at any quote volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.values import is_finite, has_multiple_values
from tickloom.plans.history import get_last_daily_quotes, get_ticks
from tickloom.sources.tables import read_history

# Without a split, the ratio of a recorded close to the one implied by the next day's quotes is normally in this range.
NON_SPLIT_RATIO_RANGE = (0.57, 1.75)
MAX_DAYS_BETWEEN_CLOSES = 4


def compute_risk_metrics(history: DataFrame) -> DataFrame:
    """Compute each symbol's first-to-last close growth, volatility (sample stddev of log returns) and max drawdown."""
    date_window = Window.partitionBy("symbol").orderBy("quote_date")
    daily_metrics = get_last_daily_quotes(get_ticks(history)).withColumns(
        {
            "log_return": F.log(F.col("price") / F.lag("price").over(date_window)),
            "drawdown": 1 - F.col("price") / F.max("price").over(date_window),
        }
    )
    volatility = F.when(
        has_multiple_values("log_return"), F.stddev_samp("log_return")
    ).when(F.count("log_return") > 1, 0.0)
    return daily_metrics.groupBy("symbol").agg(
        F.expr("int(count(*)) AS n_days"),
        F.expr("max_by(price, quote_date) / min_by(price, quote_date) AS growth"),
        volatility.alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def adjust_for_splits(history: DataFrame) -> DataFrame:
    """Return daily closes adjusted for stock splits.

    Price minus change gives the provider's adjusted previous close. If that differs widely from the
    close recorded at most a few days earlier, the ratio of the two is taken as the split ratio.
    """
    closes = get_last_daily_quotes(
        get_ticks(history, "change").filter(
            is_finite("change") & (F.col("change") < F.col("price"))
        )
    )
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("quote_date"))
    close_ratio = F.lead("price").over(newest_first) / (
        F.col("price") - F.col("change")
    )
    is_recent = (
        F.datediff("quote_date", F.lead("quote_date").over(newest_first))
        <= MAX_DAYS_BETWEEN_CLOSES
    )
    split_ratio = F.when(
        is_recent & ~close_ratio.between(*NON_SPLIT_RATIO_RANGE), close_ratio
    ).otherwise(1.0)
    adjustment_factor = F.product("split_ratio").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return closes.withColumn("split_ratio", split_ratio).select(
        "symbol",
        "quote_date",
        F.col("price").alias("close_price"),
        "split_ratio",
        F.try_divide("price", F.coalesce(adjustment_factor, F.lit(1.0))).alias(
            "adjusted_close"
        ),
    )


def symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's growth, volatility and maximum drawdown from its daily closes."""
    return compute_risk_metrics(read_history(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits from the quotes and back-adjust earlier closes."""
    return adjust_for_splits(read_history(spark, data_dir))
