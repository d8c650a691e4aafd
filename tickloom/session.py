"""Build a Spark session tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

import pyspark
from pyspark.sql import SparkSession

# The connector version must match the Spark version.
KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split partitions skewed by a hot symbol or feed, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    # On a local filesystem, the default manager spawns several shell commands per file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # A shared class loader lets successive streaming queries reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    name: str = "tickloom",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and otherwise on the spark-submit master."""
    conf = dict(SETTINGS)
    if local_cores is not None:
        conf |= LOCAL_SETTINGS
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName(name)
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )
