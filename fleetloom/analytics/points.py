"""Base views over the loaded tables, shared by all analyses.

Loaded tables contain reloads and corrections, so deduplication keeps the row with the highest ``id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetloom.functions.clock import SECONDS_PER_HOUR, time_bucket
from fleetloom.functions.geo import has_gps_fix
from fleetloom.operators.barriers import shared
from fleetloom.operators.keyed import latest_per_key, salted_lookup_join
from fleetloom.operators.sequence import counter_block, with_window_measures, previous
from fleetloom.settings import SPEED_LIMIT_MPH

POSITION = ["latitude", "longitude"]


def track_points(breadcrumbs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on non-null ``trip_id`` and ``tstamp``; return those, ``id`` and ``columns``."""
    valid_readings = breadcrumbs.filter("trip_id IS NOT NULL AND tstamp IS NOT NULL")
    dedup_keys = ["trip_id", "tstamp"]
    return latest_per_key(
        valid_readings.select("id", *dedup_keys, *columns), dedup_keys, ["id"]
    )


def located_points(breadcrumbs: DataFrame, *columns: str) -> DataFrame:
    """Return the track points that have a valid GPS fix."""
    return track_points(breadcrumbs, *POSITION, *columns).filter(has_gps_fix())


def has_plausible_speed() -> Column:
    """Check that the speed is non-negative and below the limit."""
    return (col("speed") >= 0) & (col("speed") < SPEED_LIMIT_MPH)


def hour_bucket(timestamp_col: str = "tstamp") -> Column:
    """Return the hourly bucket for ordered windows. Each hour has few distinct timestamps."""
    return time_bucket(timestamp_col, SECONDS_PER_HOUR)


def with_previous(
    points: DataFrame, *columns: str, track: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Add ``previous_tstamp`` and ``previous_<column>`` lag columns, partitioned by ``track``."""
    measures = {f"previous_{name}": previous(name) for name in ("tstamp", *columns)}
    return with_window_measures(points, track, ["tstamp"], hour_bucket(), **measures)


def join_points_to_trips(points: DataFrame, trips: DataFrame) -> DataFrame:
    """Inner join track points to trips, salting by hour to handle skew from long trips."""
    return salted_lookup_join(
        shared(points), trips, ["trip_id"], hour_bucket(), "inner"
    )


def with_trip_details(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Add trip columns to every stored reading, salting large trips by ``id`` range."""
    return salted_lookup_join(
        readings, trips, ["trip_id"], counter_block(col("id"), 4_096)
    )


def trip_times(breadcrumbs: DataFrame) -> DataFrame:
    """Return ``start_time`` and ``end_time`` for each trip that has a timestamped reading."""
    valid_readings = breadcrumbs.filter("trip_id IS NOT NULL AND tstamp IS NOT NULL")
    return valid_readings.groupBy("trip_id").agg(
        F.min("tstamp").alias("start_time"), F.max("tstamp").alias("end_time")
    )


def latest_by_trip(df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each trip's latest row in the Trip or Stop table, including nulls."""
    trip_rows = df.filter("trip_id IS NOT NULL").select("id", "trip_id", *columns)
    return latest_per_key(trip_rows, ["trip_id"], ["id"]).drop("id")


def latest_complete_by_trip(df: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`latest_by_trip`, but drop trips whose latest row has a null in ``columns``."""
    return latest_by_trip(df, *columns).dropna(subset=list(columns))
