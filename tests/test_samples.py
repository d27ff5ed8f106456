"""End-to-end load tests comparing two small feed samples with manually calculated results."""

import pytest
from pyspark.sql.functions import unix_seconds

from fleetloom.plans import loads, tables
from fleetloom.settings import RuleProfile, Settings
from tests.builders import make_feed_body, reports
from tests.support import to_multiset


@pytest.mark.parametrize("profile", RuleProfile)
def test_loads_single_trip_from_feed_file(warehouse, tmp_path, profile):
    # The sample trip and its velocities at five-second intervals.
    trip = {"event_no_trip": "168174100", "opd_date": "18-SEP-20", "vehicle_id": "2263"}
    velocities = ["", "9", "9", "8", "9", "8", "9", "9"]
    records = [
        {**trip, "act_time": str(44_654 + 5 * step), "velocity": velocity}
        for step, velocity in enumerate(velocities)
    ]
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/feed.json").write_text(make_feed_body(*records))
    loads.load_feed_files(str(tmp_path / "saved"), warehouse, Settings(profile=profile))

    breadcrumbs_df = (
        warehouse.table(tables.BREADCRUMB)
        .read()
        .select(unix_seconds("tstamp"), "speed")
    )
    timestamps, speeds = zip(*sorted(breadcrumbs_df.collect()))
    assert timestamps == tuple(range(1_600_457_054, 1_600_457_090, 5))
    expected_mph = {"": 0, "8": 17.895488, "9": 20.132424}
    assert speeds == pytest.approx([expected_mph[velocity] for velocity in velocities])
    trips_df = warehouse.table(tables.TRIP).read().drop("batch_id")
    assert to_multiset(trips_df) == {(168174100, 0, 2263, "Weekday", 0): 1}
    assert to_multiset(warehouse.table(tables.BREADCRUMB_REPORT).read(), "failed") == {
        (0,): 11
    }


@pytest.mark.parametrize("profile", RuleProfile)
def test_load_stops_drops_trip_with_conflicting_routes(spark, warehouse, profile):
    fields = "trip_id", "route_num", "direction", "service_key"
    # The sample's six reports: trip, route, direction and service code.
    lines = [
        "170969190 164 0 U",
        "170969190 164 1 U",
        "170969340 134 1 U",
        "170969396 105 1 U",
        "170969469 6 1 S",
        "170969469 157 0 S",
    ]
    raw_df = reports(spark, *(dict(zip(fields, line.split())) for line in lines))
    loads.load_stops(raw_df, warehouse, Settings(profile=profile))
    assert to_multiset(warehouse.table(tables.STOP).read().drop("batch_id")) == {
        (170969190, 164, "Sunday", 0): 1,
        (170969190, 164, "Sunday", 1): 1,
        (170969340, 134, "Sunday", 1): 1,
        (170969396, 105, "Sunday", 1): 1,
    }
