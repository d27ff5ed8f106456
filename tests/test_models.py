"""Tests for model accuracy on held-out trips and on synthetic routes with known ground truth."""

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from fleetloom.analytics.points import POSITION, track_points, trip_times
from fleetloom.models import queries
from fleetloom.models.running_times import ArrivalModel
from fleetloom.sources.inputs import read_stored
from tests import odd_tables
from tests.brute_force import great_circle_metres
from tests.builders import NOON
from tests.support import run_duckdb_query, to_multiset


def test_route_classifier_is_accurate_on_held_out_trips(spark, sample_dir):
    labelled = (
        queries.route_classifier(spark, sample_dir)
        .filter("actual_route IS NOT NULL")
        .collect()
    )
    assert len(labelled) >= 30 and all(row.trip_id % 5 == 0 for row in labelled)
    assert (
        statistics.mean(row.actual_route == row.predicted_route for row in labelled)
        >= 0.9
    )


def test_duration_model_beats_median_baseline(spark, sample_dir):
    rows = queries.trip_duration_model(spark, sample_dir).collect()
    baseline = statistics.median(row.actual_s for row in rows)
    error = statistics.mean(abs(row.actual_s - row.predicted_s) for row in rows)
    assert error <= 0.6 * statistics.mean(abs(row.actual_s - baseline) for row in rows)


def test_arrival_model_beats_median_baseline(spark, sample_dir):
    rows = queries.arrival_time_model(spark, sample_dir).collect()
    baseline = statistics.median(row.actual_s for row in rows)
    error = statistics.median(abs(row.actual_s - row.predicted_s) for row in rows)
    assert error <= 0.4 * statistics.median(
        abs(row.actual_s - baseline) for row in rows
    )


@pytest.mark.parametrize(
    "query, asked",
    [
        (
            queries.route_classifier,
            """SELECT DISTINCT trip_id, route_id
               FROM stored_breadcrumbs LEFT JOIN latest_stops USING (trip_id)
               WHERE trip_id IS NOT NULL AND tstamp IS NOT NULL AND abs(latitude) <= 90
                 AND abs(longitude) <= 180 AND (route_id IS NULL OR trip_id % 5 = 0)""",
        ),
        (
            queries.trip_duration_model,
            """SELECT trip_id, epoch(end_time - start_time)
               FROM timed_trips JOIN latest_stops USING (trip_id)
               WHERE route_id IS NOT NULL AND end_time > start_time AND trip_id % 5 = 0""",
        ),
        (
            queries.arrival_time_model,
            """SELECT trip_id, epoch(end_time - tstamp)
               FROM track_points JOIN timed_trips USING (trip_id) JOIN latest_stops USING (trip_id)
               WHERE route_id IS NOT NULL AND trip_id % 5 = 0""",
        ),
    ],
    ids=["route", "duration", "arrival"],
)
def test_all_eligible_edge_case_trips_get_predictions(spark, odd_dir, query, asked):
    rows = query(spark, odd_dir).collect()
    assert rows and Counter((row[0], row[-2]) for row in rows) == Counter(
        run_duckdb_query(odd_dir, asked)
    )
    assert all(0 <= row[-1] < math.inf for row in rows)


@pytest.mark.parametrize(
    "query",
    [queries.route_classifier, queries.trip_duration_model, queries.arrival_time_model],
)
def test_held_out_trips_are_excluded_from_training(spark, tmp_path, query):
    tables = odd_tables.generate_input_tables(seed=1)
    held_out = [row for row in tables["stored_stops"] if (row["trip_id"] or 1) % 5 == 0]
    rows = query(
        spark, odd_tables.write(tmp_path, tables | {"stored_stops": held_out})
    ).collect()
    assert {row[-1] for row in rows} == {None}


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_discovered_stops_meet_min_spacing_and_cover_stationary_points(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    stationary_points = run_duckdb_query(
        data_dir,
        """SELECT route_id, list((latitude, longitude))
           FROM track_points JOIN latest_stops USING (trip_id)
           WHERE located AND speed = 0 AND route_id IS NOT NULL GROUP BY route_id""",
    )
    stops_by_route = defaultdict(list)
    for stop in (
        queries.stop_location_discovery(spark, data_dir).orderBy("stop_no").collect()
    ):
        stops_by_route[stop.route_id].append(stop)
    assert stops_by_route.keys() == dict(stationary_points).keys()

    for route, points in stationary_points:
        stop_coords = [
            (stop.latitude, stop.longitude) for stop in stops_by_route[route]
        ]
        assert all(
            great_circle_metres(a, b) > 25
            for a, b in itertools.combinations(stop_coords, 2)
        )
        nearest = (
            min(
                (great_circle_metres(p, coord), n)
                for n, coord in enumerate(stop_coords, 1)
            )
            for p in points
        )
        support = Counter(stop_no for distance, stop_no in nearest if distance <= 30)
        assert support == {stop.stop_no: stop.points for stop in stops_by_route[route]}
        assert support.total() >= 0.95 * len(points)


DETOUR, BREAKDOWN = 1, 2


def get_corner_route_position(
    along_m: float, offset_m: float = 0
) -> tuple[float, float]:
    """Return (latitude, longitude) on a synthetic route that runs 1 km north, then 1 km east."""
    north = min(along_m, 1_000)
    east = max(along_m - 1_000, 0) + offset_m
    return 1 + north / 111_195, 30 + east / 111_195


@pytest.fixture(scope="module")
def corner_route(tmp_path_factory):
    """Write noisy corner-route trips; return the path and each reading's true route distance."""
    rng, rows, ground_truth = random.Random(8), [], {}
    for trip in range(1, 41):
        along_m = 0.0
        seconds = trip * 900
        speed_mps = rng.uniform(6, 9)
        stall_steps = 100 if trip == BREAKDOWN else 0
        while True:
            stalled = stall_steps > 0 and along_m > 700
            offset_m = 300 if trip == DETOUR and 200 < along_m < 600 else 0
            noisy_position = along_m + rng.gauss(0, 2), offset_m + rng.gauss(0, 2)
            latitude, longitude = get_corner_route_position(*noisy_position)
            row = {
                "id": len(rows),
                "trip_id": trip,
                "tstamp": NOON + dt.timedelta(seconds=seconds),
            }
            speed_mph = 0.0 if stalled else speed_mps * 2.24
            rows.append(
                row | {"latitude": latitude, "longitude": longitude, "speed": speed_mph}
            )
            ground_truth[row["id"]] = along_m
            if along_m == 2_000:
                break
            stall_steps -= stalled
            seconds += 5
            along_m = min(2_000, along_m + (0 if stalled else 5 * speed_mps))
    rows += [{"id": -1, "trip_id": 3}, {"id": -2, "latitude": 1.0, "longitude": 30.0}]
    stops = [
        {"id": trip, "trip_id": trip, "route_id": 7, "direction": 0}
        for trip in range(1, 41)
    ]
    tables = {"stored_breadcrumbs": rows, "stored_stops": stops}
    return odd_tables.write(tmp_path_factory.mktemp("corner"), tables), ground_truth


def test_centre_line_matches_true_route(spark, corner_route):
    vertices = queries.route_centre_lines(spark, corner_route[0]).collect()
    assert vertices[0].length_m == pytest.approx(2_000, rel=0.02)
    assert all(
        great_circle_metres(
            (v.latitude, v.longitude), get_corner_route_position(v.along_m)
        )
        < 25
        for v in vertices
    )


def test_readings_are_projected_onto_centre_line(spark, corner_route):
    data_dir, ground_truth = corner_route
    projected = queries.route_shape_inference(spark, data_dir).collect()
    assert len(projected) == len(ground_truth) + 2
    assert [row.along_m for row in projected if row.id < 0] == [None, None]
    on_route = [row for row in projected if row.id >= 0 and row.trip_id != DETOUR]
    assert max(abs(row.along_m - ground_truth[row.id]) for row in on_route) < 35
    assert statistics.median(row.offset_m for row in on_route) < 3


def test_detour_and_breakdown_have_highest_anomaly_scores(spark, corner_route):
    scores = queries.anomalous_trip_scores(spark, corner_route[0]).collect()
    flagged = {row.trip_id: row.symptom for row in scores if row.score > 4}
    assert len(scores) == 40 and flagged.keys() == {DETOUR, BREAKDOWN}
    assert flagged[DETOUR] == "detour" and flagged[BREAKDOWN] in (
        "standstill",
        "overrun",
    )


def street_grid(along_m: float) -> tuple[float, float]:
    """Return (north, east) in metres on a synthetic route of alternating 400 m north/east legs."""
    block_pairs, remainder_m = divmod(along_m, 800)
    return 400 * block_pairs + min(remainder_m, 400), 400 * block_pairs + max(
        remainder_m - 400, 0
    )


def spur(along_m: float) -> tuple[float, float]:
    """Return (north, east) in metres on a synthetic northbound route.

    After 1 km, the route takes a 600 m out-and-back spur to the east.
    """
    return min(along_m, 1_000) + max(along_m - 2_200, 0), max(
        600 - abs(along_m - 1_600), 0
    )


GRID, SPUR, STRAIGHT = 1, 2, 3
LONG_DETOUR, WILD_FIX = 301, 302


@pytest.fixture(scope="module")
def long_routes(tmp_path_factory):
    """Write noisy trips on three routes; return the path and each reading's true route distance."""
    shapes = {
        GRID: (street_grid, 20_000),
        SPUR: (spur, 3_000),
        STRAIGHT: (lambda along_m: (along_m, 0), 12_000),
    }
    rng = random.Random(9)
    rows = []
    stops = []
    ground_truth = {}
    for route, (shape, length_m) in shapes.items():
        for trip in range(100 * route, 100 * route + 25):
            stops.append(
                {"id": trip, "trip_id": trip, "route_id": route, "direction": 0}
            )
            speed_mps = rng.uniform(6, 9)
            for step in range(math.ceil(length_m / (5 * speed_mps)) + 1):
                along_m = ground_truth[len(rows)] = min(5 * speed_mps * step, length_m)
                north, east = (coord + rng.gauss(0, 2) for coord in shape(along_m))
                on_detour = trip == LONG_DETOUR and 5_000 < along_m < 6_000
                if on_detour or (trip, step) == (WILD_FIX, 50):
                    east += 400 if trip == LONG_DETOUR else 9_000
                position = {
                    "latitude": 1 + north / 111_195,
                    "longitude": 30 + east / 111_195,
                }
                row = {"id": len(rows), "trip_id": trip, "speed": speed_mps * 2.24}
                rows.append(
                    row | position | {"tstamp": NOON + dt.timedelta(seconds=5 * step)}
                )
    tables = {"stored_breadcrumbs": rows, "stored_stops": stops}
    return odd_tables.write(tmp_path_factory.mktemp("long"), tables), ground_truth


def test_shape_inference_handles_long_winding_routes_and_spurs(spark, long_routes):
    data_dir, ground_truth = long_routes
    projected = queries.route_shape_inference(spark, data_dir).collect()
    (grid_length,) = {row.length_m for row in projected if row.route_id == GRID}
    assert grid_length == pytest.approx(20_000, rel=0.02)
    assert (
        max(
            abs(row.along_m - ground_truth[row.id])
            for row in projected
            if row.route_id == SPUR
        )
        < 50
    )


def test_flags_short_detour_on_long_route_but_not_gps_outlier(spark, long_routes):
    scores = (
        queries.anomalous_trip_scores(spark, long_routes[0])
        .filter("score > 4")
        .collect()
    )
    assert [(row.trip_id, row.symptom) for row in scores] == [(LONG_DETOUR, "detour")]


def test_arrival_predictions_do_not_depend_on_future_points(spark, corner_route):
    breadcrumbs_df, stops_df = read_stored(
        spark, corner_route[0], "breadcrumbs", "stops"
    )
    trips_df = trip_times(breadcrumbs_df).join(stops_df.drop("id"), "trip_id")
    trips_df = trips_df.withColumn("duration_s", lit(300.0))
    points_df = track_points(breadcrumbs_df, *POSITION)
    model = ArrivalModel.fit(points_df, trips_df.filter("trip_id != 5"))

    def predict(observed_df):
        trip_df = trip_times(observed_df).join(stops_df.drop("id"), "trip_id")
        return set(
            to_multiset(
                model.predict(observed_df.join(trip_df, "trip_id")), "id", "predicted_s"
            )
        )

    full_track_df = points_df.filter("trip_id = 5")
    early_predictions = predict(full_track_df.orderBy("tstamp").limit(10))
    assert len(early_predictions) == 10 and early_predictions < predict(full_track_df)


def test_edge_case_tracks_get_finite_scores_and_in_range_positions(spark, odd_dir):
    scores = queries.anomalous_trip_scores(spark, odd_dir).collect()
    assert scores and all(0 <= row.score < math.inf for row in scores)
    projected = queries.route_shape_inference(spark, odd_dir).collect()
    assert [(len(projected),)] == run_duckdb_query(
        odd_dir, "SELECT count(*) FROM stored_breadcrumbs"
    )
    assert all(
        row.along_m is None or 0 <= row.along_m <= row.length_m + 1e-6
        for row in projected
    )
