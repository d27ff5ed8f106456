"""Entry points that fit and apply each model on a data directory.

The predictive models hold out a fifth of the trips from training and return actual and predicted
values for those trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fleetloom.analytics.points import (
    POSITION,
    latest_complete_by_trip,
    latest_by_trip,
    located_points,
    join_points_to_trips,
    track_points,
    trip_times,
    with_trip_details,
)
from fleetloom.analytics.routes import LINE_KEY
from fleetloom.functions.clock import seconds_between
from fleetloom.models.anomalies import SCORED_COLUMNS, score_trips
from fleetloom.models.route_classifier import RouteClassifier, extract_track_features
from fleetloom.models.route_shapes import (
    VERTEX_SPACING_M,
    fit_centre_lines,
    snap_to_lines,
    with_trip_progress,
)
from fleetloom.models.running_times import ArrivalModel, DurationModel
from fleetloom.models.stop_locations import discover_stops
from fleetloom.operators.barriers import shared
from fleetloom.operators.keyed import any_null, lookup_join
from fleetloom.runtime import checkpoint_to_scratch
from fleetloom.sources.inputs import read_stored


def _is_held_out() -> Column:
    return col("trip_id") % 5 == 0


def _routed_trips(breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    trip_routes = latest_by_trip(stops, *LINE_KEY, "service_key").filter(
        "route_id IS NOT NULL"
    )
    trips = trip_times(breadcrumbs).join(trip_routes, "trip_id")
    with_duration = trips.withColumn(
        "duration_s", seconds_between("start_time", "end_time")
    )
    return checkpoint_to_scratch(with_duration, "trips")


def _points_on_lines(breadcrumbs: DataFrame, stops: DataFrame) -> DataFrame:
    points = located_points(breadcrumbs, "speed").drop("id")
    return checkpoint_to_scratch(
        with_trip_progress(
            join_points_to_trips(points, latest_complete_by_trip(stops, *LINE_KEY))
        ),
        "points",
    )


def route_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the route of each held-out or unlabelled trip from its GPS track."""
    breadcrumbs, stops = read_stored(spark, data_dir, "breadcrumbs", "stops")
    features = checkpoint_to_scratch(extract_track_features(breadcrumbs), "signs")
    routes = latest_by_trip(stops, "route_id")
    trips = checkpoint_to_scratch(
        features.select("trip_id").distinct().join(routes, "trip_id", "left"), "trips"
    )
    is_training = col("route_id").isNotNull() & ~_is_held_out()
    model = RouteClassifier.fit(features, trips.filter(is_training))
    inference_trips = trips.filter(~is_training).withColumnRenamed(
        "route_id", "actual_route"
    )
    return inference_trips.join(
        model.predict(lookup_join(features, inference_trips, ["trip_id"], "left_semi")),
        "trip_id",
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each held-out trip from its route and departure time."""
    trips = _routed_trips(*read_stored(spark, data_dir, "breadcrumbs", "stops"))
    valid_trips = trips.filter("duration_s > 0")
    predictions = DurationModel.fit(valid_trips.filter(~_is_held_out())).predict(
        valid_trips.filter(_is_held_out())
    )
    return predictions.selectExpr(
        "trip_id", "route_id", "duration_s AS actual_s", "predicted_s"
    )


def arrival_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the remaining travel time at every point of each held-out trip."""
    breadcrumbs, stops = read_stored(spark, data_dir, "breadcrumbs", "stops")
    trips = _routed_trips(breadcrumbs, stops)
    points = track_points(breadcrumbs, *POSITION)
    model = ArrivalModel.fit(points, trips.filter(~_is_held_out()))
    predictions = model.predict(
        join_points_to_trips(points, trips.filter(_is_held_out()))
    )
    actual = seconds_between("tstamp", "end_time").alias("actual_s")
    return predictions.select("trip_id", "tstamp", actual, "predicted_s")


def stop_location_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each route's stops by clustering the positions where its buses are stationary."""
    breadcrumbs, stops = read_stored(spark, data_dir, "breadcrumbs", "stops")
    stationary_points = located_points(breadcrumbs, "speed").filter("speed = 0")
    return discover_stops(
        join_points_to_trips(
            stationary_points, latest_complete_by_trip(stops, "route_id")
        )
    )


def route_centre_lines(
    spark: SparkSession, data_dir: str, spacing_m: float = VERTEX_SPACING_M
) -> DataFrame:
    """Return the centre line vertices of each route and direction, for drawing a network map."""
    points = _points_on_lines(*read_stored(spark, data_dir, "breadcrumbs", "stops"))
    return fit_centre_lines(points, spacing_m)


def route_shape_inference(
    spark: SparkSession, data_dir: str, spacing_m: float = VERTEX_SPACING_M
) -> DataFrame:
    """Return each reading with its distance along and offset from its route's fitted centre line."""
    breadcrumbs, stops = read_stored(spark, data_dir, "breadcrumbs", "stops")
    points = _points_on_lines(breadcrumbs, stops)
    lines = checkpoint_to_scratch(fit_centre_lines(points, spacing_m), "lines")
    readings = breadcrumbs.select("id", "trip_id", "tstamp", *POSITION)
    with_routes = with_trip_details(readings, latest_complete_by_trip(stops, *LINE_KEY))
    # Readings with a null trip or timestamp have no progress. Salt by id to avoid null-key skew.
    join_keys = ["trip_id", "tstamp"]
    progress_cols = ["driven_m", "trip_m", "course"]
    null_key_salt = when(any_null(join_keys), col("id")).alias("apart")
    progress = points.select(
        *join_keys, lit(None).cast("bigint").alias("apart"), *progress_cols
    )
    with_progress = lookup_join(
        with_routes.select("*", null_key_salt), progress, [*join_keys, "apart"]
    )
    return snap_to_lines(shared(with_progress.drop("apart")), lines).drop(
        *progress_cols
    )


def anomalous_trip_scores(
    spark: SparkSession, data_dir: str, spacing_m: float = VERTEX_SPACING_M
) -> DataFrame:
    """Return each trip's anomaly score and type, comparing its track and speeds to its route's."""
    points = _points_on_lines(*read_stored(spark, data_dir, "breadcrumbs", "stops"))
    lines = checkpoint_to_scratch(fit_centre_lines(points, spacing_m), "lines")
    return score_trips(
        checkpoint_to_scratch(
            snap_to_lines(points, lines).select(*SCORED_COLUMNS), "placed"
        )
    )
