"""Health checks on GPS feed fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from fleetloom.functions.json_text import array_length
from fleetloom.sources.feeds import HTTP_OK, classify_response_fault


def summarise_source_health(responses: DataFrame) -> DataFrame:
    """Count failed fetches by type, and days with no successful fetch, per depot endpoint."""
    element_count = when(col("status") == HTTP_OK, array_length(col("body")))
    fetches = responses.withColumn("elements", element_count).withColumn(
        "fault", classify_response_fault("elements")
    )
    counters = {
        "fetches": count("*"),
        "bad_status": count_if(col("fault") == "bad_status"),
        "not_an_array": count_if(col("fault") == "not_an_array"),
        "elements": coalesce(F.sum("elements"), lit(0)),
    }
    daily_stats = fetches.groupBy("source_id", "batch_id").agg(
        *(counter.alias(name) for name, counter in counters.items()),
        bool_or(col("fault").isNull()).alias("usable"),
    )
    return daily_stats.groupBy("source_id").agg(
        *(F.sum(name).alias(name) for name in counters),
        count_if(~col("usable")).alias("lost_days"),
        F.max(when(col("usable"), col("batch_id"))).alias("last_usable_day"),
    )
