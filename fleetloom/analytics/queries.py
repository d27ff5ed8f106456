"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import network, ridership, routes, trips, vehicles
from fleetloom.analytics.points import located_points
from fleetloom.operators.simplify import simplify_tracks
from fleetloom.quality.breadcrumbs import CheckedBreadcrumbs, check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.runtime import scratch_path
from fleetloom.sources.feeds import (
    decode_elements,
    select_raw_readings,
    split_responses,
)
from fleetloom.sources.inputs import read_for_parsing, read_stored, read_table


def _read_checked_breadcrumbs(spark: SparkSession, data_dir: str) -> CheckedBreadcrumbs:
    return check_breadcrumbs(read_for_parsing(spark, data_dir, "breadcrumb_records"))


def breadcrumbs_with_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table of readings with vehicle, route and service type, partitioned by date."""
    enriched = trips.readings_with_route(
        *read_stored(spark, data_dir, "breadcrumbs", "trips", "stops")
    )
    path = scratch_path(spark, "readings-with-route")
    enriched.hint("rebalance", "local_date").write.partitionBy("local_date").parquet(
        path
    )
    return spark.read.schema(enriched.schema).parquet(path).select(*enriched.columns)


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip's start time, duration, distance, speed, vehicle and route."""
    return trips.summarise_trips(
        *read_stored(spark, data_dir, "breadcrumbs", "trips", "stops")
    )


def track_gaps_and_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time gaps and implausible GPS jumps in the loaded tracks."""
    return trips.find_gaps_and_jumps(read_table(spark, data_dir, "stored_breadcrumbs"))


def trip_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned 15-second intervals for playback and comparison."""
    return trips.resample(read_table(spark, data_dir, "stored_breadcrumbs"))


def dwell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and for how long buses are stationary during trips."""
    return trips.find_dwells(read_table(spark, data_dir, "stored_breadcrumbs"))


def trip_track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a tolerance of 15 metres."""
    points = located_points(read_table(spark, data_dir, "stored_breadcrumbs"))
    return simplify_tracks(points, tolerance_m=15)


def stop_segment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time and distance between consecutive stop events of each trip."""
    return trips.segment_times(_read_checked_breadcrumbs(spark, data_dir).clean())


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance per vehicle and service date, flagging totals over the 300 km limit."""
    return vehicles.daily_distance(_read_checked_breadcrumbs(spark, data_dir).clean())


def vehicle_sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation failures per vehicle to identify faulty sensors."""
    return vehicles.sensor_health(_read_checked_breadcrumbs(spark, data_dir))


def vehicle_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute layovers and overlaps between each vehicle's successive trips."""
    return vehicles.layovers(*read_stored(spark, data_dir, "breadcrumbs", "trips"))


def route_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds by route, direction, service type and hour of day."""
    return routes.speed_by_hour(*read_stored(spark, data_dir, "breadcrumbs", "stops"))


def route_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per route over the full history."""
    return routes.speed_percentiles(
        *read_stored(spark, data_dir, "breadcrumbs", "stops")
    )


def route_schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per route and service date."""
    stops = check_stops(read_table(spark, data_dir, "stop_records"))
    return routes.schedule_adherence(
        _read_checked_breadcrumbs(spark, data_dir).clean(), stops.clean()
    )


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure frequency and regularity per route and direction."""
    return routes.compute_headways(
        *read_stored(spark, data_dir, "breadcrumbs", "stops")
    )


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips on the same route and direction that ran close together."""
    return routes.detect_bunching(*read_stored(spark, data_dir, "breadcrumbs", "stops"))


def peak_trips_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per route and day for fleet sizing."""
    return routes.peak_concurrent_trips(
        *read_stored(spark, data_dir, "breadcrumbs", "stops")
    )


def route_interlining_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes that share vehicles and can therefore propagate delays to each other."""
    return routes.interlining_groups(*read_stored(spark, data_dir, "trips", "stops"))


def speed_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speeds by grid cell and day type for a heat map."""
    return network.compute_speed_grid(read_table(spark, data_dir, "stored_breadcrumbs"))


def slow_zone_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent slow grid cells into congestion zones."""
    return network.find_slow_zones(read_table(spark, data_dir, "stored_breadcrumbs"))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest grid cell to all reachable cells."""
    return network.travel_times_from_hub(
        read_table(spark, data_dir, "stored_breadcrumbs")
    )


def _read_stop_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.parse_stop_calls(read_for_parsing(spark, data_dir, "stop_pages"))


def stop_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum boardings and alightings per route and physical stop."""
    return ridership.stop_totals(_read_stop_calls(spark, data_dir))


def trip_passenger_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's passenger load, peak-load stop and passenger count discrepancy."""
    return ridership.passenger_loads(_read_stop_calls(spark, data_dir))


def stop_call_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported stop call to its trip's GPS track to map boarding locations."""
    elements = decode_elements(
        split_responses(read_for_parsing(spark, data_dir, "feed_responses"))
    )
    raw = select_raw_readings(elements).withColumnRenamed("response_id", "origin")
    return ridership.call_positions(
        _read_stop_calls(spark, data_dir), check_breadcrumbs(raw).clean()
    )
