"""Market breadth: counts of advancing and declining symbols per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.values import is_finite, null_unless
from tickloom.operators.ordered import RunningAggregate, with_running_aggregates
from tickloom.plans.history import with_quote_date, snapshot_ordering
from tickloom.schemas import SNAPSHOT_KEYS
from tickloom.sources.tables import read_history
from tickloom.workspace import materialize


def compute_breadth(history: DataFrame) -> DataFrame:
    """Compute advancers, decliners, the median move and the feed's intraday running net advances per snapshot.

    Each symbol is counted once, using its first valid entry. Snapshots with no valid entries still get a row.
    """
    is_valid = F.isnotnull("list_pos") & is_finite("changes_percentage")
    # Null the symbol of invalid entries so they are never selected but their snapshot stays in the output.
    entries = history.withColumn("symbol", null_unless(is_valid, "symbol"))
    # The window and the aggregation use the same keys, so they share one shuffle.
    window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy("symbol", "list_pos")
    is_first = F.isnotnull("symbol") & ~F.col("symbol").eqNullSafe(
        F.lag("symbol").over(window)
    )
    snapshots = (
        entries.withColumn("move", null_unless(is_first, "changes_percentage"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.expr("int(count(move)) AS n_symbols"),
            F.expr("int(count_if(move > 0)) AS advancers"),
            F.expr("int(count_if(move < 0)) AS decliners"),
            F.expr("int(count_if(move = 0)) AS flat"),
            F.median("move").alias("median_move"),
        )
    )
    net_advances = RunningAggregate.sum(F.expr("advancers - decliners"))
    breadth = with_quote_date(materialize(snapshots, "breadth"))
    return with_running_aggregates(
        breadth, snapshot_ordering("quote_date"), running_balance=net_advances
    ).drop("quote_date")


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each archived snapshot by its advancers, decliners and median move."""
    return compute_breadth(read_history(spark, data_dir))
