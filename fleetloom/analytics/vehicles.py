"""Vehicle-level fleet analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_subtract, try_sum

from fleetloom.analytics.points import latest_complete_by_trip, trip_times
from fleetloom.functions.clock import SECONDS_PER_DAY, seconds_between, time_bucket
from fleetloom.functions.parsing import to_double
from fleetloom.operators.sequence import with_window_measures, max_before, previous
from fleetloom.quality.breadcrumbs import CheckedBreadcrumbs, count_dropped_by_rule
from fleetloom.settings import DEFAULTS


def daily_distance(
    clean_readings: DataFrame, limit_m: int = DEFAULTS.max_trip_meters
) -> DataFrame:
    """Sum trip odometer distances per vehicle and service date.

    Trip distance is the maximum reading minus the minimum, so duplicate records have no effect.
    """
    group_keys = ["vehicle_id", "service_date"]
    readings = clean_readings.select(*group_keys, "trip_id", "meters").dropna()
    trip_distance = try_subtract(F.max("meters"), F.min("meters")).alias("span")
    by_vehicle_date = (
        readings.groupBy(*group_keys, "trip_id").agg(trip_distance).groupBy(*group_keys)
    )
    totals = by_vehicle_date.agg(
        count("*").alias("trips"), try_sum("span").alias("distance_m")
    )
    return totals.withColumn("over_limit", col("distance_m") > limit_m)


def sensor_health(checked: CheckedBreadcrumbs) -> DataFrame:
    """Compute dropped record counts by validation rule and GPS quality metrics per vehicle."""
    readings = checked.readings.filter("vehicle_id IS NOT NULL")
    record_count = count("*")
    return (
        readings.withColumn("hdop", to_double("gps_hdop"))
        .groupBy("vehicle_id")
        .agg(
            record_count.alias("records"),
            *(
                count_dropped_by_rule(rule).alias(rule)
                for rule in ("no_position", "speed_limit", "odometer")
            ),
            ((record_count - count_if(col("rule").isNull())) / record_count).alias(
                "dropped_share"
            ),
            avg("satellites").alias("mean_satellites"),
            avg("hdop").alias("mean_hdop"),
        )
    )


def layovers(breadcrumbs: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each trip with its vehicle's previous trip, the layover time and an overlap flag."""
    vehicle_trips = trip_times(breadcrumbs).join(
        latest_complete_by_trip(trips, "vehicle_id"), "trip_id"
    )
    lagged = with_window_measures(
        vehicle_trips,
        ["vehicle_id"],
        ["start_time", "trip_id"],
        time_bucket("start_time", SECONDS_PER_DAY),
        previous_trip_id=previous("trip_id"),
        previous_end=previous("end_time"),
        busy_until=max_before(col("end_time")),
    )
    return lagged.select(
        "trip_id",
        "vehicle_id",
        "start_time",
        "end_time",
        "previous_trip_id",
        seconds_between("previous_end", "start_time").alias("layover_s"),
        (col("busy_until") > col("start_time")).eqNullSafe(True).alias("overlapping"),
    )
