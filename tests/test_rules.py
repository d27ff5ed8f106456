"""Boundary tests for each data quality rule under the intended and literal profiles."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import unix_seconds

from fleetloom.monitoring.profiles import compare_rule_profiles
from fleetloom.quality.breadcrumbs import AUDITS, check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.settings import RuleProfile, Settings
from tests.builders import MONDAY, readings, reports
from tests.support import to_multiset

OK = None


def make_rows_with_values(field, *values, **common_fields):
    return [{field: value, **common_fields} for value in values]


# Each case holds a batch of records, the rule each is expected to fail under the intended
# profile, and the same for the literal profile (None if identical).
BREADCRUMB_CASES = {
    "junk": (make_rows_with_values("gps_satellites", "ERR", "nan"), ["junk", OK], None),
    "position": (make_rows_with_values("gps_latitude", ""), ["no_position"], [OK]),
    "heading only": (
        make_rows_with_values("velocity", "", None),
        [OK, "speed_heading"],
        [OK, "speed_limit"],
    ),
    "speed only": (make_rows_with_values("direction", ""), ["speed_heading"], [OK]),
    "neither": (
        make_rows_with_values("velocity", None, direction=None),
        ["speed_limit"],
        None,
    ),
    "speed": (
        make_rows_with_values("velocity", "35.7", "35.8", "-1"),
        [OK, "speed_limit", OK],
        None,
    ),
    "respelt repeat": (
        make_rows_with_values("meters", "5", "5.0", act_time="1"),
        [OK, "repeat"],
        None,
    ),
    "text differs": (
        make_rows_with_values("gps_hdop", "1", "1.0", act_time="1"),
        [OK, OK],
        None,
    ),
    "level odometer": (
        make_rows_with_values("meters", "10", "10", "20"),
        [OK] * 3,
        None,
    ),
    "falling odometer": (
        make_rows_with_values("meters", "10", "30", "20"),
        ["odometer"] * 3,
        None,
    ),
    "missing odometer": (
        make_rows_with_values("meters", "10", ""),
        ["odometer"] * 2,
        None,
    ),
    "no trip": (
        make_rows_with_values("meters", "30", "20", event_no_trip=""),
        [OK, OK],
        None,
    ),
    "replayed trip": (
        make_rows_with_values("meters", "1", "2", "1", act_time="1"),
        [OK, OK, "repeat"],
        None,
    ),
    "dropped fall": (
        [{}, {"meters": "1", "velocity": "50"}],
        [OK, "speed_limit"],
        None,
    ),
    "headings in range": (
        make_rows_with_values("direction", "0", "359"),
        [OK, OK],
        None,
    ),
    "heading out of range": (
        make_rows_with_values("direction", "0", "359", "360"),
        [OK, OK, "heading_range"],
        ["heading_range", OK, "heading_range"],
    ),
    "missing time": (
        make_rows_with_values("act_time", "0", None),
        [OK, "clock_time"],
        [OK, OK],
    ),
    "only missing times": (
        make_rows_with_values("act_time", None),
        ["clock_time"],
        None,
    ),
    "negative time": (
        make_rows_with_values("act_time", "0", None, "-1"),
        [OK, "clock_time", "clock_time"],
        None,
    ),
}

MINORITY_SERVICE_KEY = "minority_service_key"
STOP_CASES = {
    "no key": (
        make_rows_with_values("service_key", "", "nan", None),
        ["no_service_key"] * 3,
        None,
    ),
    "unknown key": (
        make_rows_with_values("service_key", "w", "W ", "NaN"),
        ["unknown_service_key"] * 3,
        None,
    ),
    "direction": (
        make_rows_with_values("direction", "1.0", "2", "0.5", None),
        [OK] + ["direction"] * 3,
        None,
    ),
    "no trip": (
        make_rows_with_values("trip_id", None, "pending"),
        ["no_trip"] * 2,
        None,
    ),
    "one route": (make_rows_with_values("route_num", "7", "7.0", None), [OK] * 3, None),
    "no route": (make_rows_with_values("route_num", None), [OK], None),
    "two routes": (
        [
            *make_rows_with_values("route_num", "1", "2"),
            {"trip_id": "5", "route_num": None},
        ],
        ["route_conflict", "route_conflict", OK],
        ["route_conflict"] * 3,
    ),
    "stray key": (
        make_rows_with_values("service_key", "S", "S", "W"),
        [OK, OK, MINORITY_SERVICE_KEY],
        [MINORITY_SERVICE_KEY, MINORITY_SERVICE_KEY, OK],
    ),
    "tied keys": (
        make_rows_with_values("service_key", "S", "U"),
        [MINORITY_SERVICE_KEY, OK],
        None,
    ),
}


@pytest.mark.parametrize("profile", RuleProfile)
@pytest.mark.parametrize(
    "cases, build, check",
    [
        (BREADCRUMB_CASES, readings, check_breadcrumbs),
        (STOP_CASES, reports, check_stops),
    ],
    ids=["breadcrumbs", "stops"],
)
def test_quarantine_reports_first_failed_rule(spark, profile, cases, build, check):
    case_names, records = [], []
    for offset, (name, (batch, _, _)) in enumerate(cases.items()):
        case_names += [name] * len(batch)
        records += [
            {**record, "batch_id": MONDAY + dt.timedelta(offset)} for record in batch
        ]
    quarantine_df = check(
        build(spark, *records), Settings(profile=profile)
    ).quarantine()
    failed_rule_by_seq = dict(quarantine_df.select("seq", "rule").collect())

    actual = defaultdict(list)
    for seq, name in enumerate(case_names):
        actual[name].append(failed_rule_by_seq.get(seq))
    assert actual == {
        name: literal if literal and profile == RuleProfile.LITERAL else intended
        for name, (_, intended, literal) in cases.items()
    }


def test_profile_differences_are_counted_by_rule(spark):
    records, expected = [], Counter()
    for offset, (batch, intended, literal) in enumerate(BREADCRUMB_CASES.values()):
        batch_id = MONDAY + dt.timedelta(offset)
        records += [{**record, "batch_id": batch_id} for record in batch]
        for intended_rule, literal_rule in zip(intended, literal or intended):
            if (intended_rule is OK) != (literal_rule is OK):
                expected[
                    batch_id,
                    "intended" if intended_rule else "literal",
                    intended_rule or literal_rule,
                ] += 1
    differences = compare_rule_profiles(readings(spark, *records)).collect()
    assert {row[:3]: row.records for row in differences} == expected != {}


def test_audits_flag_trips_without_dropping_them(spark):
    raw_df = readings(
        spark,
        *make_rows_with_values("gps_satellites", "7", "9", event_no_trip="1"),
        *make_rows_with_values("gps_satellites", "", event_no_trip="2"),
        *make_rows_with_values("meters", "0", "300000", event_no_trip="3"),
        *make_rows_with_values("meters", "0", "300001", event_no_trip="4"),
        *make_rows_with_values("vehicle_id", "1", "2", event_no_trip="5"),
        *make_rows_with_values("vehicle_id", "1", "", event_no_trip="6"),
    )
    result = check_breadcrumbs(raw_df)
    flagged = result.audits().collect()
    flags = {(row.trip_id, name) for row in flagged for name in AUDITS if row[name]}
    low_satellites, excess_distance, multiple_vehicles = AUDITS
    assert len(flagged) == 4 and flags == {
        (1, low_satellites),
        (2, low_satellites),
        (4, excess_distance),
        (5, multiple_vehicles),
    }
    assert result.clean().count() == raw_df.count()


def test_valid_trip_produces_breadcrumbs_and_one_trip_row(spark):
    result = check_breadcrumbs(
        readings(spark, *make_rows_with_values("velocity", "", "9", "8"))
    )
    rows = sorted(
        result.breadcrumbs().select(unix_seconds("tstamp"), "speed").collect()
    )
    noon_pacific = dt.datetime(2023, 11, 3, 19, tzinfo=dt.timezone.utc).timestamp()
    assert [seconds - noon_pacific for seconds, _ in rows] == [0, 5, 10]
    assert [speed for _, speed in rows] == pytest.approx([0, 20.132424, 17.895488])
    assert to_multiset(result.trips().drop("arrival")) == {
        (MONDAY, 100000001, 0, 12, "Weekday", 0): 1
    }


def test_speed_limit_time_zone_and_date_format_are_configurable(spark):
    raw_df = readings(
        spark,
        *make_rows_with_values(
            "velocity", "4", "5", opd_date="2023/11/03", act_time="0"
        ),
    )
    settings = Settings(
        time_zone="Europe/Paris", date_format="yyyy/MM/dd", speed_limit_mph=10
    )
    clean_df = check_breadcrumbs(raw_df, settings).clean()
    midnight = dt.datetime(2023, 11, 2, 23, tzinfo=dt.timezone.utc).timestamp()
    assert to_multiset(clean_df.select(unix_seconds("tstamp"))) == {(midnight,): 1}
