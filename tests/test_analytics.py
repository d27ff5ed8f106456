"""Test analyses that SQL cannot express against brute-force results or their error bounds."""

import bisect
import itertools
import statistics
from collections import Counter, defaultdict

import pytest

from fleetloom.analytics import queries
from fleetloom.monitoring.queries import daily_distinct_estimates
from tests import brute_force
from tests.support import run_duckdb_query


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_track_simplification_matches_douglas_peucker(spark, data_dir):
    points = run_duckdb_query(
        data_dir,
        "SELECT id, trip_id, latitude, longitude FROM track_points WHERE located ORDER BY tstamp",
    )
    actual = queries.trip_track_simplify(spark, data_dir).collect()
    assert sorted(row.id for row in actual) == brute_force.douglas_peucker_ids(
        points, 15
    )
    assert {
        (row.id, row.trip_id, row.latitude, row.longitude) for row in actual
    } <= set(points)


def test_hub_travel_times_match_bellman_ford(spark, data_dir):
    points = run_duckdb_query(
        data_dir,
        """SELECT trip_id, (floor(latitude * 200), floor(longitude * 200)), micros
           FROM track_points WHERE located ORDER BY trip_id, tstamp""",
    )
    visits = [
        next(group) for _, group in itertools.groupby(points, lambda point: point[:2])
    ]
    durations_by_edge = defaultdict(list)
    for (trip_id, cell, start), (next_trip_id, next_cell, end) in itertools.pairwise(
        visits
    ):
        if trip_id == next_trip_id and all(
            abs(a - b) <= 1 for a, b in zip(cell, next_cell)
        ):
            durations_by_edge[cell, next_cell].append((end - start) / 1e6)
    point_counts = Counter(cell for _, cell, _ in points)
    hub = min(point_counts, key=lambda cell: (-point_counts[cell], cell))
    edges = [
        (*edge, statistics.median_low(durations))
        for edge, durations in durations_by_edge.items()
    ]

    actual = queries.hub_travel_times(spark, data_dir).collect()
    assert {(y, x): seconds for y, x, seconds in actual} == brute_force.bellman_ford(
        edges, hub
    )


def test_speed_percentile_rank_error_is_within_one_percent(spark, data_dir):
    speeds_by_route = dict(
        run_duckdb_query(
            data_dir,
            """SELECT route_id, list(speed ORDER BY speed)
               FROM stored_breadcrumbs LEFT JOIN latest_stops USING (trip_id)
               WHERE speed >= 0 AND speed < 80 GROUP BY route_id""",
        )
    )
    actual = queries.route_speed_percentiles(spark, data_dir).collect()
    assert {row.route_id: row.readings for row in actual} == {
        k: len(v) for k, v in speeds_by_route.items()
    }
    for route_id, count, *estimates in actual:
        for quantile, estimate in zip([0.15, 0.5, 0.85, 0.99], estimates):
            assert estimate in speeds_by_route[route_id]
            assert (
                bisect.bisect_left(speeds_by_route[route_id], estimate)
                <= (quantile + 0.01) * count
            )
            assert (
                bisect.bisect_right(speeds_by_route[route_id], estimate)
                >= (quantile - 0.01) * count
            )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    readings = run_duckdb_query(
        data_dir,
        "SELECT batch_id, trip_id, vehicle_id, latitude || ' ' || longitude FROM typed_readings",
    )
    actual = daily_distinct_estimates(spark, data_dir).collect()
    assert {row.batch_id: row.records for row in actual} == Counter(
        row[0] for row in readings
    )
    for day, _, *estimates in actual:
        exact_counts = [
            len(
                {
                    row[column_index]
                    for row in readings
                    if 0 <= (day - row[0]).days < window_days
                }
                - {None}
            )
            for window_days in (1, 7)
            for column_index in (1, 2, 3)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)
