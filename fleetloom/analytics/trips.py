"""Trip-level analytics on GPS tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    try_subtract,
    when,
)

from fleetloom.analytics.points import (
    POSITION,
    has_plausible_speed,
    hour_bucket,
    latest_by_trip,
    located_points,
    track_points,
    with_previous,
    with_trip_details,
)
from fleetloom.functions.clock import local_date, seconds_between, time_bucket
from fleetloom.functions.geo import great_circle_m, has_gps_fix
from fleetloom.operators.keyed import latest_per_key
from fleetloom.operators.sequence import (
    counter_block,
    with_window_measures,
    previous,
    sum_before,
)
from fleetloom.operators.sessions import merge_spans
from fleetloom.settings import MPH_PER_METRE_PER_SECOND, SPEED_LIMIT_MPH


def readings_with_route(
    breadcrumbs: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Add local date, vehicle, route and service type to readings, preserving the row count."""
    reports = latest_by_trip(stops, "route_id", "service_key", "direction")
    trip_details = latest_by_trip(trips, "vehicle_id").join(
        reports.withColumnRenamed("direction", "trip_direction"), "trip_id", "full"
    )
    return with_trip_details(
        breadcrumbs.withColumn("local_date", local_date("tstamp")), trip_details
    )


def summarise_trips(
    breadcrumbs: DataFrame, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Summarise each trip's vehicle, route, times, speeds and distance between valid GPS fixes."""
    points = track_points(breadcrumbs, *POSITION, "speed").withColumn(
        "located", has_gps_fix()
    )
    segments = with_previous(points, *POSITION, track=["trip_id", "located"])
    segment_m = when(col("located"), great_circle_m("previous_"))
    speed = when(has_plausible_speed(), col("speed"))
    trip_stats = segments.groupBy("trip_id").agg(
        count("*").alias("points"),
        F.min("tstamp").alias("start_time"),
        F.max("tstamp").alias("end_time"),
        seconds_between(F.min("tstamp"), F.max("tstamp")).alias("duration_s"),
        coalesce(F.sum(segment_m), lit(0.0)).alias("distance_m"),
        avg(speed).alias("mean_speed"),
        F.max(speed).alias("max_speed"),
    )
    return (
        trip_stats.join(latest_by_trip(trips, "vehicle_id"), "trip_id", "left")
        .join(latest_by_trip(stops, "route_id"), "trip_id", "left")
        .select("trip_id", "vehicle_id", "route_id", *trip_stats.columns[1:])
    )


def find_gaps_and_jumps(
    breadcrumbs: DataFrame, max_gap_s: float = 30, max_mph: float = SPEED_LIMIT_MPH
) -> DataFrame:
    """Find points that follow a time gap or imply an implausible speed from the previous point."""
    segments = with_previous(located_points(breadcrumbs), *POSITION).select(
        "id",
        "trip_id",
        "tstamp",
        seconds_between("previous_tstamp", "tstamp").alias("gap_s"),
        great_circle_m("previous_").alias("distance_m"),
    )
    mph = col("distance_m") / col("gap_s") * MPH_PER_METRE_PER_SECOND
    flags = {
        "implied_mph": mph,
        "is_gap": col("gap_s") > max_gap_s,
        "is_jump": mph >= max_mph,
    }
    return segments.withColumns(flags).filter("is_gap OR is_jump")


def resample(
    breadcrumbs: DataFrame, interval_s: int = 15, max_gap_s: int = 60
) -> DataFrame:
    """Interpolate positions at aligned intervals. Never extrapolate or fill gaps over ``max_gap_s``."""
    segments = with_previous(located_points(breadcrumbs), *POSITION)
    gap_s = seconds_between("previous_tstamp", "tstamp")
    # Each point generates the ticks in the interval (previous_tstamp, tstamp].
    last_bucket = time_bucket("tstamp", interval_s)
    is_aligned = timestamp_seconds(last_bucket * interval_s) == col("tstamp")
    first_bucket = when(
        gap_s <= max_gap_s, time_bucket("previous_tstamp", interval_s) + 1
    ).when(is_aligned, last_bucket)
    ticks = segments.withColumn(
        "slot",
        explode(when(first_bucket <= last_bucket, sequence(first_bucket, last_bucket))),
    )
    ticks = ticks.withColumn("tick", timestamp_seconds(col("slot") * interval_s))

    is_interpolated = col("tick") != col("tstamp")
    fraction = seconds_between("previous_tstamp", "tick") / gap_s
    position_cols = []
    for axis in POSITION:
        start = col(f"previous_{axis}")
        end = col(axis)
        interpolated = start + (end - start) * fraction
        position_cols.append(
            when(is_interpolated, interpolated).otherwise(end).alias(axis)
        )
    return ticks.select(
        "trip_id", "tick", *position_cols, is_interpolated.alias("interpolated")
    )


def find_dwells(breadcrumbs: DataFrame, max_gap_s: int = 30) -> DataFrame:
    """Find runs of two or more consecutive zero-speed points, with duration and mean position."""
    points = track_points(breadcrumbs, *POSITION, "speed")
    is_stationary = col("speed").eqNullSafe(0)
    # Gaps and islands: consecutive stationary points share the same running count of moving points.
    moving_count = sum_before((~is_stationary).cast("int"))
    running_counts = with_window_measures(
        points, ["trip_id"], ["tstamp"], hour_bucket(), moves=moving_count
    )
    spans = running_counts.filter(is_stationary).select(
        "trip_id",
        "moves",
        col("tstamp").alias("first_time"),
        col("tstamp").alias("last_time"),
        lit(1).alias("points"),
        has_gps_fix().cast("int").alias("located"),
        *(when(has_gps_fix(), col(axis)).alias(axis) for axis in POSITION),
    )
    dwells = merge_spans(
        spans, ["trip_id", "moves"], max_gap_s, ["points", "located", *POSITION]
    )
    return dwells.filter("points >= 2").select(
        "trip_id",
        col("first_time").alias("start_time"),
        col("last_time").alias("end_time"),
        "points",
        seconds_between("first_time", "last_time").alias("dwell_s"),
        *(try_divide(axis, "located").alias(axis) for axis in POSITION),
    )


def segment_times(clean_readings: DataFrame) -> DataFrame:
    """Compute travel time and odometer distance between consecutive stop events of each trip.

    A stop event's departure is the last clean reading that references it, across all batches.
    """
    event_keys = ["trip_id", "stop_event_id"]
    readings = clean_readings.select(
        *event_keys, col("act_time").alias("depart_s"), "arrival", "meters"
    )
    departures = latest_per_key(readings.dropna(), event_keys, ["depart_s", "arrival"])
    lagged = with_window_measures(
        departures,
        ["trip_id"],
        ["depart_s", "stop_event_id"],
        counter_block(col("depart_s"), size=300),
        earlier=sum_before(lit(1)),
        previous_s=previous("depart_s"),
        previous_meters=previous("meters"),
    )
    return lagged.select(
        *event_keys,
        (col("earlier") + 1).cast("int").alias("segment_no"),
        "depart_s",
        (col("depart_s") - col("previous_s")).alias("travel_s"),
        try_subtract("meters", "previous_meters").alias("distance_m"),
    )
