"""Symbol segmentation by price level, move size and quote frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.usable import filter_valid_moves
from tickloom.plans.history import get_distinct_ticks
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize

FEATURES = {
    "log_price": "avg(ln(price))",
    "log_move": "log1p(avg(abs(changes_percentage)))",
    "log_count": "ln(count(*))",
}
# A standard deviation below this is floating-point noise in a constant feature, which standardising would amplify.
_SPREAD_EPSILON = 1e-9


def symbol_traits(history: DataFrame, min_quotes: int = 20) -> DataFrame:
    """Compute `FEATURES` for each symbol that has at least `min_quotes` quotes with a valid price and move."""
    return (
        get_distinct_ticks(filter_valid_moves(history), "changes_percentage")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_quotes"),
            *(F.expr(formula).alias(name) for name, formula in FEATURES.items()),
        )
        .filter(F.col("n_quotes") >= min_quotes)
        .drop("n_quotes")
    )


def cluster_symbols(
    history: DataFrame, n_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each symbol's features and its `cluster_no`, assigned by k-means on the standardised features."""
    features = materialize(symbol_traits(history), "symbol-traits")
    moments = (
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread"))
        for name in FEATURES
    )
    scales = features.agg(*moments).first()
    if scales[0].mean is None:
        return features.withColumn("cluster_no", F.lit(0))
    vectors = features.withColumn(
        "features", array_to_vector(F.array(*map(_standardise, FEATURES, scales)))
    )
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster_no"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def _standardise(name: str, scale: Row) -> Column:
    return (
        (F.col(name) - scale.mean) / scale.spread
        if scale.spread > _SPREAD_EPSILON
        else F.lit(0.0)
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the regularly quoted symbols into four clusters."""
    return cluster_symbols(read_history(spark, data_dir))
