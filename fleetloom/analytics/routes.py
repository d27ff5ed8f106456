"""Route-level service metrics: speed, punctuality, regularity and fleet requirements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    percentile_approx,
    stddev_pop,
    struct,
)

from fleetloom.analytics.points import (
    has_plausible_speed,
    hour_bucket,
    latest_complete_by_trip,
    located_points,
    join_points_to_trips,
    track_points,
    trip_times,
    with_trip_details,
)
from fleetloom.functions.clock import local_date, local_hour, seconds_between
from fleetloom.functions.parsing import to_double
from fleetloom.operators.barriers import shared
from fleetloom.operators.components import connected_components
from fleetloom.operators.keyed import latest_per_key, lookup_join
from fleetloom.operators.proximity import proximity_join
from fleetloom.operators.sequence import with_window_measures, previous, sum_before
from fleetloom.runtime import checkpoint_to_scratch

LINE_KEY = ["route_id", "direction"]

_CELL_POINTS = 64


def speed_by_hour(breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """Aggregate speeds by route, direction, service type and local hour, weighting points equally."""
    trip_stats = (
        track_points(breadcrumbs, "speed")
        .filter(has_plausible_speed())
        .groupBy("trip_id", local_hour("tstamp").alias("local_hour"))
        .agg(
            count("*").alias("points"),
            F.sum("speed").alias("speed_sum"),
            F.max("speed").alias("max_speed"),
            count_if(col("speed") == 0).alias("standing"),
        )
    )
    stats_with_route = lookup_join(
        trip_stats,
        latest_complete_by_trip(stops, *LINE_KEY, "service_key"),
        ["trip_id"],
        "inner",
    )
    return stats_with_route.groupBy(*LINE_KEY, "service_key", "local_hour").agg(
        F.sum("points").alias("points"),
        count("*").alias("trips"),
        (F.sum("speed_sum") / F.sum("points")).alias("mean_speed"),
        F.max("max_speed").alias("max_speed"),
        (F.sum("standing") / F.sum("points")).alias("standing_share"),
    )


def speed_percentiles(
    breadcrumbs: DataFrame,
    stops: DataFrame,
    percentiles: tuple[int, ...] = (15, 50, 85, 99),
) -> DataFrame:
    """Estimate speed percentiles per route using a mergeable sketch with at most 0.1% rank error.

    Readings without a route are grouped under a null ``route_id``.
    """
    speeds = breadcrumbs.filter(has_plausible_speed()).select("id", "trip_id", "speed")
    quantiles = percentile_approx(
        "speed", [percentile / 100 for percentile in percentiles], 1_000
    )
    by_route = with_trip_details(
        speeds, latest_complete_by_trip(stops, "route_id")
    ).groupBy("route_id")
    return by_route.agg(
        count("*").alias("readings"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def schedule_adherence(
    clean_readings: DataFrame,
    clean_stops: DataFrame,
    early_s: float = -60,
    late_s: float = 300,
) -> DataFrame:
    """Count early, on-time and late readings per route and service date, after deduplication."""
    dedup_keys = ["trip_id", "service_date", "act_time"]
    readings = clean_readings.select(
        *dedup_keys, "arrival", to_double("schedule_deviation").alias("deviation")
    )
    deviation = col("deviation")
    trip_stats = (
        latest_per_key(readings.dropna(subset=dedup_keys), dedup_keys, ["arrival"])
        .filter(deviation.isNotNull())
        .groupBy("trip_id", "service_date")
        .agg(
            count("*").alias("readings"),
            count_if(deviation < early_s).alias("early"),
            count_if(deviation.between(early_s, late_s)).alias("on_time"),
            count_if(deviation > late_s).alias("late"),
            F.sum(deviation).alias("deviation_sum"),
        )
    )
    reports = clean_stops.select(
        "trip_id", "arrival", col("route_num").alias("route_id")
    )
    trip_routes = latest_per_key(reports, ["trip_id"], ["arrival"]).filter(
        "route_id IS NOT NULL"
    )
    by_route_date = lookup_join(trip_stats, trip_routes, ["trip_id"], "inner").groupBy(
        "route_id", "service_date"
    )
    return by_route_date.agg(
        *(F.sum(name).alias(name) for name in ("readings", "early", "on_time", "late")),
        (F.sum("deviation_sum") / F.sum("readings")).alias("mean_deviation"),
    )


def compute_headways(breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """Summarise the time between consecutive departures per route, direction and local date."""
    group_keys = [*LINE_KEY, "local_date"]
    departures = trip_times(breadcrumbs).join(
        latest_complete_by_trip(stops, *LINE_KEY), "trip_id"
    )
    lagged = with_window_measures(
        departures.withColumn("local_date", local_date("start_time")),
        group_keys,
        ["start_time", "trip_id"],
        hour_bucket("start_time"),
        previous_start=previous("start_time"),
    )
    headway = seconds_between("previous_start", "start_time")
    return lagged.groupBy(*group_keys).agg(
        count("*").alias("trips"),
        avg(headway).alias("mean_headway_s"),
        F.max(headway).alias("max_headway_s"),
        stddev_pop(headway).alias("sd_headway_s"),
    )


def peak_concurrent_trips(breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per route and local date, and when the peak first occurs.

    Uses a sweep line over start and end events to avoid a self-join on trips.
    """
    events = (
        trip_times(breadcrumbs)
        .join(latest_complete_by_trip(stops, "route_id"), "trip_id")
        .selectExpr(
            "route_id",
            "stack(2, start_time, 1, 0, end_time, 0, 1) AS (at, starts, ends)",
        )
        .groupBy("route_id", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    active_before = sum_before(col("starts") - col("ends"))
    running_counts = with_window_measures(
        events, ["route_id"], ["at"], hour_bucket("at"), running=active_before
    )
    active_trips = col("running") + col("starts")
    by_route_date = running_counts.filter("starts > 0").groupBy(
        "route_id", local_date("at").alias("local_date")
    )
    return by_route_date.agg(
        F.sum("starts").alias("trips"),
        F.max(active_trips).alias("peak_trips"),
        min_by("at", struct(-active_trips, "at")).alias("peak_time"),
    )


def detect_bunching(
    breadcrumbs: DataFrame,
    stops: DataFrame,
    max_distance_m: float = 100,
    max_gap_s: float = 5,
) -> DataFrame:
    """Find trip pairs on the same route and direction within the distance and time thresholds."""
    points_with_route = join_points_to_trips(
        located_points(breadcrumbs), latest_complete_by_trip(stops, *LINE_KEY)
    )
    points = shared(points_with_route.drop("id"))
    encounters = proximity_join(
        points, points, LINE_KEY, max_distance_m, max_gap_s, cell_rows=_CELL_POINTS
    )
    encounters = encounters.filter("trip_id < other_trip_id")
    pair_keys = [col("trip_id").alias("trip_a"), col("other_trip_id").alias("trip_b")]
    return encounters.groupBy(*pair_keys, *LINE_KEY).agg(
        count("*").alias("encounters"),
        F.min("tstamp").alias("first_time"),
        F.min("distance_m").alias("min_distance_m"),
    )


def interlining_groups(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Group routes that share vehicles, directly or transitively.

    Each of a vehicle's routes gets one edge to that vehicle's minimum route ID, which yields the
    same connected components as adding an edge for every pair.
    """
    trip_assignments = latest_complete_by_trip(trips, "vehicle_id").join(
        latest_complete_by_trip(stops, "route_id"), "trip_id"
    )
    vehicle_routes = trip_assignments.select("vehicle_id", "route_id").distinct()
    min_routes = vehicle_routes.groupBy("vehicle_id").agg(
        F.min("route_id").alias("dst")
    )
    edges = lookup_join(vehicle_routes, min_routes, ["vehicle_id"]).groupBy(
        col("route_id").alias("src"), "dst"
    )
    edges = checkpoint_to_scratch(edges.count(), "route-links")

    # Count each vehicle once, using the self-loop on its minimum route ID.
    vehicle_counts = edges.filter("src = dst").select(col("src").alias("node"), "count")
    routes = connected_components(edges).join(vehicle_counts, "node", "left")
    groups = routes.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_routes"),
        F.sum("count").alias("group_vehicles"),
    )
    members = routes.select(col("node").alias("route_id"), "component")
    return lookup_join(members, groups, ["component"]).drop("component")
