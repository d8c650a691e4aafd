"""Forecast each symbol's absolute daily move, as a basis for choosing alert thresholds."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.values import has_multiple_values
from tickloom.plans.history import daily_moves
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize

TRAINING_END = date(2025, 3, 24)
MIN_HISTORY_DAYS = 3
RECENT_DAYS = 3
# Pseudo-count, in days, that shrinks a symbol's historical average towards the market average.
PRIOR_DAYS = 2
# In percent. Larger moves are clipped to this size for training, so one outlier cannot distort the model.
MAX_TRAINING_MOVE_SIZE = 100.0


def build_move_size_examples(
    history: DataFrame, max_move_size: float = MAX_TRAINING_MOVE_SIZE
) -> DataFrame:
    """Return each absolute daily move and its clipped square `root`, with features from the symbol's prior days.

    Market-wide volatility varies by day, while a symbol's excess over the daily market average persists,
    so the features are its long-run and recent average excess.
    """
    sizes = daily_moves(history).select(
        "symbol", "quote_date", F.abs("move").alias("actual_size")
    )
    sizes = sizes.withColumn(
        "root", F.sqrt(F.least("actual_size", F.lit(max_move_size)))
    )
    market = sizes.groupBy("quote_date").agg(F.avg("root").alias("market_root"))
    excess = F.col("root") - F.col("market_root")
    symbol_window = Window.partitionBy("symbol").orderBy("quote_date")
    prior_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        "n_earlier": F.count("*").over(prior_window),
        "own_root": F.avg("root").over(prior_window),
        "usual_excess": F.sum(excess).over(prior_window)
        / (F.count("*").over(prior_window) + PRIOR_DAYS),
        "recent_excess": F.avg(excess).over(
            symbol_window.rowsBetween(-RECENT_DAYS, -1)
        ),
    }
    return (
        sizes.join(market, "quote_date")
        .withColumns(features)
        .filter(F.col("n_earlier") >= MIN_HISTORY_DAYS)
    )


def forecast_sizes(
    history: DataFrame,
    training_end: date = TRAINING_END,
    max_move_size: float = MAX_TRAINING_MOVE_SIZE,
) -> DataFrame:
    """Train on the days before `training_end`, and forecast each remaining day from the symbol's prior days.

    Regression estimates the mean, but the median minimises absolute error, so forecasts are shifted by the
    median training residual. If training labels are absent or constant, fall back to the symbol's own average.
    """
    examples = materialize(
        build_move_size_examples(history, max_move_size), "move-sizes"
    )
    is_training = F.col("quote_date") < training_end
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    predicted_root = F.col("own_root")
    if training.agg(has_multiple_values("root")).first()[0]:
        stages = [
            VectorAssembler(
                inputCols=["usual_excess", "recent_excess"], outputCol="features"
            ),
            LinearRegression(labelCol="root", regParam=1e-3, solver="normal"),
        ]
        model = Pipeline(stages=stages).fit(training)
        median_residual = (
            model.transform(training)
            .agg(F.expr("percentile_approx(root - prediction, 0.5)"))
            .first()[0]
        )
        holdout = model.transform(holdout)
        predicted_root = F.greatest(F.col("prediction") + median_residual, F.lit(0.0))
    return holdout.select(
        "symbol",
        "quote_date",
        "actual_size",
        (predicted_root**2).alias("predicted_size"),
    )


def move_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's predicted and actual daily move size for the holdout period."""
    return forecast_sizes(read_history(spark, data_dir))
