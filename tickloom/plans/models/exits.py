"""Predict whether a symbol will exit its feed's list at the next poll."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, utc_date
from tickloom.operators.ordered import with_lead
from tickloom.operators.usable import filter_valid_symbols
from tickloom.plans.history import compare_lists, with_quote_date, snapshot_ordering
from tickloom.schemas import SNAPSHOT_KEYS
from tickloom.sources.api import POLL_INTERVAL_SECONDS
from tickloom.sources.tables import read_history, read_table
from tickloom.workspace import repartition_by_row_count, materialize, prevent_broadcast

TRAINING_END = datetime(2025, 3, 24, tzinfo=UTC)
MEMBER_DAY_KEYS = ("feed_id", "symbol", "quote_date")

# To avoid data leakage, features use only the feed's settings, the current snapshot and prior days.
FEATURES = {
    "depth": "(list_pos - top_pos + 1) / (bottom_pos - top_pos + 1)",
    "depth_squared": "pow((list_pos - top_pos + 1) / (bottom_pos - top_pos + 1), 2)",
    "places_below": "log1p(bottom_pos - list_pos)",
    "leads_list": "int(list_pos = top_pos)",
    "list_length": "log1p(bottom_pos - top_pos)",
    "pause": f"ln(IF(pause_seconds > 0, pause_seconds, {POLL_INTERVAL_SECONDS}))",
    "time_of_day": f"pmod(unix_seconds(snapshot_ts), {DAY}) / {DAY}",
    "earlier_exit_rate": "ln((earlier_exits + 0.25D) / (earlier_polls + 2))",
}
# For training, features are quantised to this many bins per unit.
FEATURE_BINS = 12


def build_exit_examples(history: DataFrame, feeds: DataFrame) -> DataFrame:
    """Build features, `next_ts` and the `exited` label for each symbol in every snapshot that has a successor."""
    snapshots = (
        filter_valid_symbols(history)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.expr("bigint(min(list_pos)) AS top_pos"),
            F.expr("bigint(max(list_pos)) AS bottom_pos"),
        )
    )
    snapshot_pairs = with_lead(
        snapshots, snapshot_ordering(), next_ts="snapshot_ts"
    ).filter("next_ts IS NOT NULL")
    poll_intervals = feeds.select("feed_id", "pause_seconds").distinct()
    enriched_pairs = materialize(
        snapshot_pairs.join(poll_intervals, "feed_id", "left"), "poll-steps"
    )
    compared = compare_lists(history, enriched_pairs, "snapshot_ts", "next_ts").filter(
        "earlier_pos IS NOT NULL"
    )
    labelled = compared.selectExpr(
        *enriched_pairs.columns,
        "symbol",
        "earlier_pos AS list_pos",
        "later_pos IS NULL AS exited",
    )
    labelled = with_quote_date(materialize(labelled, "labelled-members"))
    prior_stats = materialize(_compute_prior_exit_stats(labelled), "track-records")
    return (
        prevent_broadcast(repartition_by_row_count(labelled, *MEMBER_DAY_KEYS))
        .join(prior_stats, list(MEMBER_DAY_KEYS))
        .selectExpr(
            *SNAPSHOT_KEYS,
            "symbol",
            "next_ts",
            "exited",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def _compute_prior_exit_stats(labelled: DataFrame) -> DataFrame:
    """Count polls and exits on prior days per feed, symbol and day, excluding outcomes not known on the same day."""
    outcomes = labelled.select(
        *MEMBER_DAY_KEYS,
        "exited",
        (utc_date("next_ts") == F.col("quote_date")).alias("settled"),
    )
    daily_counts = (
        repartition_by_row_count(outcomes, *MEMBER_DAY_KEYS)
        .groupBy(*MEMBER_DAY_KEYS)
        .agg(
            F.expr("count_if(settled) AS polls"),
            F.expr("count_if(settled AND exited) AS exits"),
        )
    )
    prior_window = (
        Window.partitionBy("feed_id", "symbol")
        .orderBy("quote_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_counts.withColumns(
        {
            f"earlier_{name}": F.zeroifnull(F.sum(name).over(prior_window))
            for name in ("polls", "exits")
        }
    )


def train_exit_model(
    examples: DataFrame, feature_bins: int = FEATURE_BINS
) -> PipelineModel | None:
    """Fit a logistic regression on examples binned into weighted rows. Return None if there are no examples."""
    binned_features = (
        F.expr(f"rint({name} * {feature_bins:d}) / {feature_bins:d} AS {name}")
        for name in FEATURES
    )
    weighted_examples = materialize(
        examples.groupBy(F.expr("double(exited) AS label"), *binned_features).count(),
        "exit-training",
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            family="binomial", weightCol="count", maxIter=30, regParam=1e-4, tol=1e-4
        ),
    ]
    return (
        None
        if weighted_examples.isEmpty()
        else Pipeline(stages=stages).fit(weighted_examples)
    )


def predict_exits(
    history: DataFrame,
    feeds: DataFrame,
    training_end: datetime = TRAINING_END,
    feature_bins: int = FEATURE_BINS,
) -> DataFrame:
    """Train on examples with labels known before `training_end`, and predict `exit_probability` from then on.

    If there is no training data, every probability defaults to 0.5.
    """
    examples = build_exit_examples(history, feeds)
    model = train_exit_model(
        examples.filter(F.col("next_ts") < training_end), feature_bins
    )
    holdout = examples.filter(F.col("snapshot_ts") >= training_end)
    probability = F.lit(0.5)
    if model is not None:
        holdout = model.transform(holdout)
        probability = vector_to_array(F.col("probability"))[1]
    return holdout.select(
        *SNAPSHOT_KEYS, "symbol", "exited", probability.alias("exit_probability")
    )


def list_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed symbol's next-poll exit probability and actual outcome for the holdout period."""
    return predict_exits(
        read_history(spark, data_dir), read_table(spark, data_dir, "feeds")
    )
