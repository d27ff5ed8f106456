"""Consistency checks across the loaded tables and against the calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, when

from fleetloom.analytics.points import latest_by_trip, trip_times
from fleetloom.functions.clock import day_type, local_date


def reconcile_trips(
    breadcrumbs: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count each trip's rows per table and report if FIXED_TRIP matches, drops or duplicates it."""

    def count_by_trip(
        df: DataFrame, count_alias: str, **distinct_columns: str
    ) -> DataFrame:
        distinct_counts = (
            count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        )
        with_trip_id = df.filter("trip_id IS NOT NULL")
        return with_trip_id.groupBy("trip_id").agg(
            count("*").alias(count_alias), *distinct_counts
        )

    counts = (
        count_by_trip(breadcrumbs, "breadcrumb_rows")
        .unionByName(
            count_by_trip(trips, "trip_rows", vehicles="vehicle_id"),
            allowMissingColumns=True,
        )
        .unionByName(
            count_by_trip(stops, "stop_rows", routes="route_id"),
            allowMissingColumns=True,
        )
        .fillna(0)
    )
    count_columns = ["breadcrumb_rows", "trip_rows", "stop_rows", "vehicles", "routes"]
    trip_rows = col("trip_rows")
    stop_rows = col("stop_rows")
    finding = (
        when(trip_rows + stop_rows == 0, "breadcrumbs_only")
        .when(stop_rows == 0, "no_stop")
        .when(trip_rows == 0, "no_trip")
        .when(greatest(trip_rows, stop_rows) > 1, "multiplied")
        .otherwise("matched")
    )
    totals = counts.groupBy("trip_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals.withColumn("finding", finding)


def find_service_key_mismatches(breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """Return trips whose service key is missing or does not match their local start date."""
    reports = latest_by_trip(stops, "route_id", "service_key")
    joined = trip_times(breadcrumbs).join(reports, "trip_id")
    return joined.select(
        "trip_id",
        "route_id",
        local_date("start_time").alias("local_date"),
        day_type("start_time").alias("calendar_key"),
        col("service_key").alias("reported_key"),
    ).filter("reported_key IS DISTINCT FROM calendar_key")
