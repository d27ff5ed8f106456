"""Spark session tuning for these jobs. It affects performance only, not results."""

from pyspark.sql import SparkSession


def session_builder() -> SparkSession.Builder:
    """Return a builder that leaves master, memory and partition counts to the cluster config."""
    return (
        SparkSession.builder.appName("fleetloom")
        # One load generates more classes than the default codegen cache holds, so a consumer
        # would recompile them all for every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Capturing the Python call site of every column takes a third of the plan-building time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
