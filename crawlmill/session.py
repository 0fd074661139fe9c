"""Spark session configuration for command-line jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins on hot keys rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Past 2,000 partitions Spark would otherwise report average block sizes, which hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs checkpoint every iteration; clean up checkpoints once they are superseded.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An iterative job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the launcher's setting."""
    builder = SparkSession.builder.appName("crawlmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
