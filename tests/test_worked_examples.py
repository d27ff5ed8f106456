"""Boundary tests for analytics queries, using small inputs and manually calculated results."""

import datetime as dt

import pytest

from fleetloom.catalog import all_queries
from tests import odd_tables
from tests.builders import (
    MONDAY,
    NOON,
    VALID_READING,
    VALID_STOP_RECORD,
    TUESDAY,
    make_feed_body,
    make_stop_page,
)

METRES_PER_DEGREE = 111_194.926_644_558_7

# Local midnight at the start of Monday, in seconds from NOON. Sunday had 25 hours as DST ended.
MIDNIGHT_OFFSET_SECONDS = -12 * 3_600
SUNDAY = MONDAY - dt.timedelta(1)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns sorted rows, with timestamps as seconds from NOON."""

    def normalize(value):
        if isinstance(value, dt.datetime) and value.tzinfo:
            return (value - NOON).total_seconds()
        return round(value, 6) if isinstance(value, float) else value

    def run_query(name, columns, **tables):
        tables_with_ids = {
            table: [
                {"id": n, "seq": n, "batch_id": MONDAY} | row
                for n, row in enumerate(rows)
            ]
            for table, rows in tables.items()
        }
        rows = all_queries()[name](
            spark, odd_tables.write(tmp_path, tables_with_ids)
        ).toArrow()
        return sorted(
            tuple(normalize(row[c]) for c in columns.split())
            for row in rows.to_pylist()
        )

    return run_query


def make_breadcrumb(seconds, north_m=0.0, trip=1, speed=10.0, **overrides):
    position = {"latitude": 1 + north_m / METRES_PER_DEGREE, "longitude": 2.0}
    timestamp = NOON + dt.timedelta(seconds=seconds)
    return {"trip_id": trip, "tstamp": timestamp, "speed": speed} | position | overrides


def spans(*intervals):
    """Build breadcrumbs at each trip's start and end time, assigning trip IDs from 1."""
    return [
        make_breadcrumb(seconds, trip=trip)
        for trip, interval in enumerate(intervals, 1)
        for seconds in interval
    ]


def make_trip_rows(trip_ids, **overrides):
    return [
        {"trip_id": trip_id, "route_id": 7, "direction": 0} | overrides
        for trip_id in trip_ids
    ]


def make_fetch_rows(id_col, content_col, *payloads):
    return [
        {id_col: n, "source_id": 1, "status": 200, content_col: payload}
        for n, payload in enumerate(payloads)
    ]


def report_of(trip, *stop_calls):
    """Build an HTML stop page for route 7 with a row per (arrival, stop, boardings, alightings)."""
    rows = (["a", "b", "c", 7, 0, "W", *stop_call] for stop_call in stop_calls)
    body = "".join(
        f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>" for row in rows
    )
    return f"<h3>{trip}</h3><table><tr></tr>{body}</table>"


def test_trip_summary(run):
    points = [
        make_breadcrumb(0, 900, speed=70.0),
        make_breadcrumb(0, 0, speed=0.0),
        make_breadcrumb(5, speed=80.0, latitude=0.0, longitude=0.0),
        make_breadcrumb(10.5, 100, speed=30.0),
        make_breadcrumb(0, trip=2, speed=-1.0),
    ]
    assert run(
        "trip_summary",
        "trip_id vehicle_id route_id points duration_s distance_m mean_speed max_speed",
        stored_breadcrumbs=points,
        stored_trips=[{"trip_id": 1, "vehicle_id": 3}, {"trip_id": 1, "vehicle_id": 4}],
        stored_stops=[*make_trip_rows([1, 2]), {"trip_id": 2}],
    ) == [(1, 4, 7, 3, 10.5, 100, 15, 30), (2, None, None, 1, 0, 0, None, None)]


def test_resampling_interpolates_gaps_up_to_60_seconds(run):
    latitudes = {-10: 1.0, 50: 7.0, 110.5: 8.0, 180: 9.0}
    points = [
        make_breadcrumb(seconds, latitude=latitude)
        for seconds, latitude in latitudes.items()
    ]
    assert run(
        "trip_resample", "tick latitude interpolated", stored_breadcrumbs=points
    ) == [
        *((tick, 2 + tick / 10, True) for tick in (0, 15, 30, 45)),
        (180, 9, False),
    ]


def test_dwell_ends_on_gap_over_30_seconds_or_null_speed(run):
    speeds = {
        0: 0.0,
        30: 0.0,
        60.5: 0.0,
        65: None,
        70: 0.0,
        75: 0.0,
        80: 0.0,
        85: 0.1,
        90: 0.0,
    }
    points = [
        make_breadcrumb(seconds, speed=speed) for seconds, speed in speeds.items()
    ]
    actual = run(
        "dwell_episodes",
        "start_time points dwell_s latitude",
        stored_breadcrumbs=points,
    )
    assert actual == [(0, 2, 30, 1), (70, 3, 10, 1)]


def test_flags_gaps_over_30_seconds_and_jumps_of_at_least_80_mph(run):
    # 80 mph is 178.8 m in five seconds.
    points = [
        make_breadcrumb(0),
        make_breadcrumb(30),
        make_breadcrumb(60.5),
        make_breadcrumb(65.5, 178),
        make_breadcrumb(70.5, 357),
    ]
    columns = "id gap_s distance_m is_gap is_jump"
    actual = run("track_gaps_and_jumps", columns, stored_breadcrumbs=points)
    assert actual == [(2, 30.5, 0, True, False), (4, 5, 179, False, True)]


def test_departure_is_last_reading_of_stop_event_across_batches(run):
    def make_reading(stop_event_id, seconds, meters, batch_id=MONDAY):
        overrides = {
            "event_no_stop": stop_event_id,
            "act_time": seconds,
            "meters": meters,
        }
        return (
            VALID_READING
            | {name: str(value) for name, value in overrides.items()}
            | {"batch_id": batch_id}
        )

    records = [
        make_reading(9, 10, 100),
        make_reading(9, 20, 150),
        make_reading(5, 50, 400),
        make_reading(4, 50, 400),
    ]
    assert run(
        "stop_segment_times",
        "segment_no stop_event_id depart_s travel_s distance_m",
        breadcrumb_records=[*records, make_reading(5, 50, 390, TUESDAY)],
    ) == [(1, 9, 20, None, None), (2, 4, 50, 30, 250), (3, 5, 50, 0, -10)]


def test_trip_overlaps_if_any_earlier_trip_ends_after_its_start(run):
    assert run(
        "vehicle_layovers",
        "trip_id previous_trip_id layover_s overlapping",
        stored_breadcrumbs=spans((0, 100), (0, 10), (50, 60), (100, 120)),
        stored_trips=make_trip_rows([1, 2, 3, 4], vehicle_id=5),
    ) == [
        (1, None, None, False),
        (2, 1, -100, True),
        (3, 2, 40, True),
        (4, 3, 40, False),
    ]


def test_headways_handle_end_of_dst(run):
    start_times = [
        MIDNIGHT_OFFSET_SECONDS - 25 * 3_600,
        MIDNIGHT_OFFSET_SECONDS - 25 * 3_600,
        MIDNIGHT_OFFSET_SECONDS - 2,
        MIDNIGHT_OFFSET_SECONDS,
    ]
    assert run(
        "route_headways",
        "local_date trips mean_headway_s max_headway_s sd_headway_s",
        stored_breadcrumbs=spans(*zip(start_times)),
        stored_stops=make_trip_rows([1, 2, 3, 4]),
    ) == [(SUNDAY, 3, 44_999, 89_998, 44_999), (MONDAY, 1, None, None, None)]


def test_on_time_window_is_1_minute_early_to_5_minutes_late(run):
    deviations = [
        (0, "999"),
        (0, "-61"),
        (1, "-60"),
        (2, "300"),
        (3, "301"),
        (4, "5"),
        (4, "soon"),
    ]
    records = [
        VALID_READING | {"act_time": str(seconds), "schedule_deviation": d}
        for seconds, d in deviations
    ]
    assert run(
        "route_schedule_adherence",
        "route_id readings early on_time late mean_deviation",
        breadcrumb_records=records,
        stop_records=[VALID_STOP_RECORD],
    ) == [(7, 4, 1, 2, 1, 120)]


def test_detects_bus_bunching_within_5_seconds_and_100_metres(run):
    points = [
        make_breadcrumb(0),
        make_breadcrumb(5, 99.9, trip=2),
        make_breadcrumb(-5.001, trip=3),
        make_breadcrumb(0, -100.1, trip=4),
    ]
    assert run(
        "bus_bunching",
        "trip_a trip_b encounters first_time min_distance_m",
        stored_breadcrumbs=[*points, make_breadcrumb(0, trip=5)],
        stored_stops=[*make_trip_rows([1, 2, 3, 4]), *make_trip_rows([5], direction=1)],
    ) == [(1, 2, 1, 0, 99.9)]


def test_trip_counts_as_active_at_end_time_and_across_midnight(run):
    intervals = (
        (MIDNIGHT_OFFSET_SECONDS - 1, MIDNIGHT_OFFSET_SECONDS + 60),
        (MIDNIGHT_OFFSET_SECONDS + 60, MIDNIGHT_OFFSET_SECONDS + 90),
        (0, 10),
        (5, 20),
    )
    assert run(
        "peak_trips_in_service",
        "local_date trips peak_trips peak_time",
        stored_breadcrumbs=spans(*intervals),
        stored_stops=make_trip_rows([1, 2, 3, 4]),
    ) == [
        (SUNDAY, 1, 1, MIDNIGHT_OFFSET_SECONDS - 1),
        (MONDAY, 3, 2, MIDNIGHT_OFFSET_SECONDS + 60),
    ]


def test_speed_grid_floors_coordinates_and_computes_exact_medians(run):
    position = {"latitude": -0.0001, "longitude": 2.0009}
    speeds = enumerate([0.0, 1.0, 4.0, 79.0, 80.0, -0.1])
    points = [
        make_breadcrumb(
            MIDNIGHT_OFFSET_SECONDS + n, trip=n % 2, speed=speed, **position
        )
        for n, speed in speeds
    ]
    assert run(
        "speed_map_grid",
        "cell_y cell_x day_class points trips mean_speed median_speed",
        stored_breadcrumbs=[
            *points,
            make_breadcrumb(MIDNIGHT_OFFSET_SECONDS - 1, **position),
        ],
    ) == [(-1, 2_000, "Sunday", 1, 1, 10, 10), (-1, 2_000, "Weekday", 4, 2, 21, 2.5)]


def test_slow_zones_connect_diagonally_and_exclude_fast_or_sparse_cells(run):
    cells = [
        (1, 2, 5, 11.9),
        (2, 1, 6, 0.0),
        (3, 1, 5, 12.0),
        (3, 2, 4, 1.0),
        (4, 1, 5, 1.0),
    ]
    points = [
        make_breadcrumb(
            n,
            trip=trip,
            speed=speed,
            latitude=(y + 0.5) / 1_000,
            longitude=(x + 0.5) / 1_000,
        )
        for trip, (y, x, count, speed) in enumerate(cells)
        for n in range(count)
    ]
    assert run(
        "slow_zone_components",
        "cell_y cell_x zone_y zone_x zone_cells zone_points",
        stored_breadcrumbs=points,
    ) == [(1, 2, 1, 2, 2, 11), (2, 1, 1, 2, 2, 11), (4, 1, 4, 1, 1, 5)]


def test_page_extraction_counts(run):
    html = (
        make_stop_page((100000001, 7, 0, "W"), (12345678, 7, 0))
        + '<H3 id="123456789">Notice</H3>'
    )
    assert run(
        "page_extraction_counts",
        "page_id headings table_count trip_ids readable_tables mismatch",
        stop_pages=make_fetch_rows("page_id", "html", html, "", None),
    ) == [(0, 3, 2, 1, 1, True), (1, 0, 0, 0, 0, False)]


def test_deduplicated_view_joins_only_latest_rows(run):
    trip_routes = [(1, 0), (1, 0), (1, None), (1, None), (2, 0), (None, 0)]
    assert run(
        "fixed_trip_uniquified",
        "trip_row_id route_id service_key",
        stored_trips=[
            {"trip_id": trip, "route_id": route} for trip, route in trip_routes
        ],
        stored_stops=[
            *make_trip_rows([1, 2, None], service_key="Weekday"),
            *make_trip_rows([1], route_id=8),
            *make_trip_rows([2], service_key="weekday"),
        ],
    ) == [(1, 8, None), (2, 8, None), (3, 8, None)]


def test_ridership_uses_latest_non_empty_report(run):
    latest_report = report_of(100000001, (0, 1, 5, -2), (0, "", 9, 9), (0, 1, "?", 3))
    pages = report_of(100000001, (0, 2, 50, 50)), latest_report, report_of(100000001)
    assert run(
        "stop_ridership",
        "route_id stop_id calls trips boardings alightings",
        stop_pages=make_fetch_rows("page_id", "html", *pages),
    ) == [(7, 1, 2, 1, 5, 3)]


def test_alightings_are_capped_at_current_passenger_load(run):
    html = report_of(100000001, (0, 1, 3, 1), (0, 2, 4, 5), (0, 3, 1, 1), (0, 4, 0, 3))
    assert run(
        "trip_passenger_loads",
        "calls peak_load peak_stop_id mean_load final_load excess_alightings",
        stop_pages=make_fetch_rows("page_id", "html", html),
    ) == [(4, 4, 2, 3, 1, 3)]


def test_stop_call_matches_nearest_reading_within_30_seconds(run):
    readings = [("100", "1"), ("100", "2"), ("120", "3")]
    body = make_feed_body(
        *({"act_time": seconds, "vehicle_id": vehicle} for seconds, vehicle in readings)
    )
    html = report_of(
        100000001, *((arrival, 1, 0, 0) for arrival in (69, 70, 110, 150, ""))
    )
    assert run(
        "stop_call_positions",
        "row_no vehicle_id gap_s",
        stop_pages=make_fetch_rows("page_id", "html", html),
        feed_responses=make_fetch_rows("response_id", "body", body),
    ) == [(1, None, None), (2, 2, 30), (3, 2, -10), (4, 3, -30), (5, None, None)]
