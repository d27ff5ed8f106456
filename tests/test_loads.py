"""Tests for loads, archives and the trip view: what reruns overwrite and what they preserve."""

import datetime as dt
import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit

from fleetloom.plans import archives, bursts, daily, loads, screening, tables, trip_view
from fleetloom.plans.numbered import NumberedWarehouse
from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.settings import Settings
from fleetloom.sources import feeds, pages, text_files
from fleetloom.sources.files import mounted_path
from fleetloom.sources.inputs import read_table
from fleetloom.sources.warehouse import Table, Warehouse
from tests.builders import (
    MONDAY,
    NOON,
    TUESDAY,
    make_feed_body,
    make_stop_page,
    readings,
    reports,
    table,
)
from tests.support import to_multiset


def count_rows_per_batch(warehouse, spec):
    return dict(
        warehouse.table(spec).read("date").groupBy("batch_id").count().collect()
    )


def list_partition_files(warehouse, spec, day):
    table_dir = mounted_path(warehouse.spark, warehouse.table(spec).folder)
    return sorted(Path(table_dir).glob(f"load_id={day}/part-*"))


@contextmanager
def failing_write(monkeypatch, spec):
    """Make writes to the given table fail and assert that the block raises OSError."""
    original_write = Table.write

    def write_or_fail(self, rows):
        if self.spec is spec:
            raise OSError("disk full")
        return original_write(self, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "write", write_or_fail)
        yield


def test_batch_reload_is_idempotent_and_new_batch_appends(spark, warehouse):
    for day in (MONDAY, MONDAY, TUESDAY):
        loads.load_breadcrumbs(
            readings(spark, {}, {}, {"meters": "?"}, day=day), warehouse
        )
    assert count_rows_per_batch(warehouse, tables.BREADCRUMB) == {MONDAY: 2, TUESDAY: 2}
    assert count_rows_per_batch(warehouse, tables.TRIP) == {MONDAY: 1, TUESDAY: 1}
    assert count_rows_per_batch(warehouse, tables.BREADCRUMB_REPORT) == {
        MONDAY: 11,
        TUESDAY: 11,
    }
    quarantine_df = warehouse.table(tables.BREADCRUMB_QUARANTINE).read()
    assert to_multiset(quarantine_df, "rule", "record.meters") == {("junk", "?"): 2}


def test_screening_clean_and_quarantine_counts_sum_to_input(spark, warehouse, odd_dir):
    jobs = {
        "breadcrumb_records": screening.screen_breadcrumbs,
        "stop_records": screening.screen_stops,
    }
    output_specs = [
        (tables.BREADCRUMB_QUARANTINE, tables.CLEAN_READINGS),
        (tables.STOP_QUARANTINE, tables.CLEAN_STOPS),
    ]
    for (name, screen), specs in zip(jobs.items(), output_specs):
        raw_df = read_table(spark, odd_dir, name)
        screen(raw_df, warehouse)
        row_counts = [warehouse.table(spec).read().count() for spec in specs]
        assert all(row_counts) and sum(row_counts) == raw_df.count()


def test_backfill_can_empty_target_partitions_and_preserves_others(spark, warehouse):
    raw_df = readings(spark, {}, {"batch_id": TUESDAY})
    loads.load_breadcrumbs(raw_df, warehouse)
    monday_files = list_partition_files(warehouse, tables.BREADCRUMB, MONDAY)
    for _ in range(2):
        loads.backfill(raw_df, warehouse, TUESDAY, TUESDAY, Settings(speed_limit_mph=5))
        assert count_rows_per_batch(warehouse, tables.BREADCRUMB) == {MONDAY: 1}
        assert count_rows_per_batch(warehouse, tables.TRIP) == {MONDAY: 1}
    assert (
        monday_files
        and list_partition_files(warehouse, tables.BREADCRUMB, MONDAY) == monday_files
    )


def test_snapshots_keep_duplicates_write_explicit_nulls_and_can_be_emptied(
    spark, warehouse
):
    loads.load_stops(
        reports(spark, *[{"route_num": None}] * 2, {"batch_id": TUESDAY}), warehouse
    )
    (snapshot_file,) = list_partition_files(warehouse, tables.STOP_SNAPSHOT, MONDAY)
    lines = snapshot_file.read_text().splitlines()
    assert [json.loads(line)["route_num"] for line in lines] == [None, None]

    loads.load_stops(reports(spark, {"direction": "2"}), warehouse)
    assert count_rows_per_batch(warehouse, tables.STOP_SNAPSHOT) == {TUESDAY: 1}
    assert count_rows_per_batch(warehouse, tables.STOP) == {TUESDAY: 1}


def test_stop_table_persists_across_databases_until_reset(spark, warehouse):
    loads.load_stops(reports(spark, {}), warehouse)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.database}_again")
    assert count_rows_per_batch(reopened, tables.STOP) == {MONDAY: 1}
    loads.reset_stop_table(reopened)
    assert count_rows_per_batch(reopened, tables.STOP) == {}


def test_database_is_bound_to_one_normalized_root_path(spark, tmp_path):
    root = tmp_path / "the lake's 100%"
    loads.load_stops(
        reports(spark, {}), Warehouse(spark, os.path.relpath(root), "spelling")
    )
    assert (root / "Stop" / f"load_id={MONDAY}").is_dir()
    assert count_rows_per_batch(
        Warehouse(spark, f"{root}/", "spelling"), tables.STOP
    ) == {MONDAY: 1}
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(spark, str(tmp_path / "elsewhere"), "spelling")


def test_each_file_is_loaded_once_as_separate_batch(warehouse, tmp_path):
    for name in ("a/1.json", "a/2.json", "b/1.json"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(make_feed_body({}, {}))
    (tmp_path / "b/cut.json").write_text("[{")
    for folder in "aba":
        loads.load_feed_files(str(tmp_path / folder), warehouse)
    assert warehouse.table(tables.BREADCRUMB).read().count() == 3

    (tmp_path / "a/3.json").write_text(make_feed_body({}))
    loads.load_feed_files(str(tmp_path / "a"), warehouse)
    assert warehouse.table(tables.BREADCRUMB).read().count() == 4
    loaded_files_df = warehouse.table(tables.FEED_FILES).read()
    assert to_multiset(loaded_files_df, "fault") == {(None,): 4, ("not_an_array",): 1}


@pytest.mark.parametrize("mounted", [True, False])
def test_saved_response_bodies_round_trip(
    spark, odd_dir, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(text_files, "mounted_path", lambda *_: None)
    responses_df = read_table(spark, odd_dir, "feed_responses")
    feeds.save_bodies(responses_df, f"{tmp_path}/saved")
    saved_df = feeds.read_feed_files(spark, f"{tmp_path}/saved")
    valid_df = feeds.split_responses(responses_df).filter("fault IS NULL")
    actual = to_multiset(
        saved_df, feeds.parse_response_id("file"), "record_no", "element"
    )
    assert actual == to_multiset(valid_df, "response_id", "record_no", "element") != {}
    files = (file for file in tmp_path.glob("saved/**/[!._]*") if file.is_file())
    valid_responses = responses_df.join(valid_df, "response_id", "left_semi").collect()
    assert sorted(file.read_bytes() for file in files) == sorted(
        r.body.encode() for r in valid_responses
    )


def test_partially_written_file_is_loaded_when_complete(warehouse, tmp_path):
    (tmp_path / "saved").mkdir()
    body = make_feed_body({}, {"act_time": "43205"})
    for content, expected_count in [(body[:99], 0), (body, 2), (body, 2)]:
        (tmp_path / "saved/1.json").write_text(content)
        loads.load_feed_files(f"{tmp_path}/saved", warehouse)
        assert warehouse.table(tables.BREADCRUMB).read().count() == expected_count


def test_quarantine_preserves_raw_field_values(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "breadcrumb_records")
    duplicated_df = raw_df.withColumn("origin", explode(lit([-1, 2**62])))
    quarantine_df = (
        check_breadcrumbs(duplicated_df).quarantine().filter(col("origin") == 2**62)
    )
    assert to_multiset(quarantine_df, "seq", "batch_id", "record.*") == to_multiset(
        raw_df
    )


def test_numbered_warehouse_deduplicates_across_days(spark, tmp_path):
    def load_day(day, route):
        warehouse = NumberedWarehouse(spark, str(tmp_path))
        input_dfs = readings(spark, {}, {}, day=day), reports(
            spark, {"route_num": route}, day=day
        )
        daily.load_both_feeds(*input_dfs, warehouse)
        return warehouse

    def collect_view(warehouse):
        view_df = spark.table(warehouse.qualified("FIXED_TRIP"))
        return to_multiset(view_df, "trip_row_id", "stop_row_id", "route_id")

    load_day(MONDAY, "7")
    warehouse = load_day(TUESDAY, "8")
    assert len(collect_view(warehouse)) == 4
    warehouse.uniquify()
    assert (
        collect_view(warehouse) == collect_view(load_day(MONDAY, "7")) == {(2, 2, 8): 1}
    )
    assert to_multiset(warehouse.table(tables.BREADCRUMB).read(), "id") == {
        (3,): 1,
        (4,): 1,
    }


def test_idle_gap_splits_trip_into_independently_validated_batches(spark, warehouse):
    payloads = [make_feed_body({"meters": meters})[1:-1] for meters in ("500", "499")]
    events = [
        (0, payloads[0]),
        (10, "no record"),
        (20, payloads[1]),
        (30.5, payloads[1]),
    ]
    rows = [
        (
            "breadcrumb_data",
            0,
            offset,
            NOON + dt.timedelta(seconds=seconds),
            None,
            payload.encode(),
        )
        for offset, (seconds, payload) in enumerate(events)
    ]

    def load_batch_start_times(gap_seconds):
        messages_df = table(spark, "topic_messages", rows * 2)
        bursts.load_idle_batches(messages_df, warehouse, gap_seconds=gap_seconds)
        loaded_rows = warehouse.table(tables.BREADCRUMB).read("timestamp").collect()
        return sorted(
            row.batch_id.timestamp() - NOON.timestamp() for row in loaded_rows
        )

    assert load_batch_start_times(9) == [0, 20, 30.5]
    assert load_batch_start_times(10) == [30.5]


def test_interrupted_file_load_resumes_without_duplicates(
    warehouse, tmp_path, monkeypatch
):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/1.json").write_text(make_feed_body({}))
    with failing_write(monkeypatch, tables.TRIP):
        loads.load_feed_files(f"{tmp_path}/saved", warehouse)
    (tmp_path / "saved/2.json").write_text(make_feed_body({}))
    loads.load_feed_files(f"{tmp_path}/saved", warehouse)
    for spec in (tables.BREADCRUMB, tables.TRIP):
        assert list(to_multiset(warehouse.table(spec).read(), "batch_id").values()) == [
            1,
            1,
        ]


def test_refetch_overwrites_only_matching_day_and_source(spark, warehouse):
    def archive(*responses):
        elements_df = feeds.split_responses(table(spark, "feed_responses", responses))
        archives.archive_feed(elements_df, warehouse)
        return to_multiset(
            warehouse.table(tables.FEED_ARCHIVE).read(), "response_id", "element"
        )

    archive((1, MONDAY, 1, 200, "[1.50, 1.50]"), (2, MONDAY, 2, 200, '["a"]'))
    archive((3, TUESDAY, 1, 200, "[3]"))
    unchanged = {(2, '"a"'): 1, (3, "3"): 1}
    assert archive((4, MONDAY, 1, 503, "[4]")) == {(1, "1.50"): 2, **unchanged}
    assert archive((5, MONDAY, 1, 200, "[]")) == {(5, None): 1, **unchanged}
    assert archive((1, MONDAY, 1, 200, "[1.50, 1.50]")) == {(5, None): 1, **unchanged}
    faults_df = warehouse.table(tables.FEED_FAULTS).read()
    assert to_multiset(faults_df, "response_id", "fault") == {(4, "bad_status"): 1}


def test_archives_stop_pages_read_from_files(spark, warehouse, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "a.html").write_text(
        make_stop_page((100000001, " 7 ", "", ""), (100000002, "7X", 0, "W"))
    )
    (pages_dir / "b.html").write_text(
        make_stop_page((100000003, 7, 0, "W")) + "<h3>Notice</h3>"
    )
    pages_df = pages.read_page_files(spark, str(pages_dir), MONDAY)
    archives.archive_stops(pages.extract_stops(pages_df), warehouse)
    archived_df = warehouse.table(tables.STOP_ARCHIVE).read("date").drop("page_id")
    assert to_multiset(archived_df) == {(MONDAY, 0, 100000001, 7, None, "nan"): 1}
    faults_df = warehouse.table(tables.PAGE_FAULTS).read()
    assert to_multiset(faults_df, "fault") == {
        ("bad_route",): 1,
        ("count_mismatch",): 1,
    }


def test_incremental_runs_with_retry_match_full_run(spark, warehouse, monkeypatch):
    body = make_feed_body({})
    html = make_stop_page((100000001, 7, 0, "W"))
    response_rows = [(1, MONDAY, 1, 200, body), (2, TUESDAY, 1, 200, body)]
    responses_df = table(spark, "feed_responses", response_rows)
    pages_df = table(
        spark, "stop_pages", [(1, MONDAY, 1, 500, None), (2, TUESDAY, 1, 200, html)]
    )
    with failing_write(monkeypatch, tables.TRIP):
        daily.run_daily(responses_df, pages_df, warehouse, day=MONDAY)
    for day in (MONDAY, TUESDAY):
        daily.run_daily(responses_df, pages_df, warehouse, day=day)

    full_run_warehouse = Warehouse.scratch(spark)
    counts_df = daily.run_daily(responses_df, pages_df, full_run_warehouse)
    assert to_multiset(counts_df) == {
        (MONDAY, 1, 0, 1, 1, 0, 1): 1,
        (TUESDAY, 1, 1, 1, 1, 1, 1): 1,
    }
    fetch_tables = tables.FEED_ARCHIVE, tables.PAGE_FAULTS
    for spec in (tables.BREADCRUMB, tables.TRIP, tables.STOP, *fetch_tables):
        assert to_multiset(warehouse.table(spec).read()) == to_multiset(
            full_run_warehouse.table(spec).read()
        )


def test_warehouse_view_reflects_subsequent_loads(spark, warehouse):
    assert trip_view.define_view(warehouse).isEmpty()
    loads.load_breadcrumbs(readings(spark, {}), warehouse)
    loads.load_stops(reports(spark, {}, {"direction": "1"}), warehouse)
    view_df = spark.table(warehouse.qualified("FIXED_TRIP"))
    assert to_multiset(view_df) == {
        (100000001, 7, 12, "Weekday", direction, 0): 1 for direction in (0, 1)
    }


def test_file_backed_view_skips_unknown_labels_or_raises_if_strict(
    spark, tmp_path, caplog
):
    trips_path = str(tmp_path / "trips")
    stops_path = str(tmp_path / "stops")
    table(spark, "stored_trips", [(1, 9, 0, 12, "Weekday", 0)]).write.parquet(
        trips_path
    )
    table(spark, "stored_stops", [(1, 9, 7, None, 1)]).write.parquet(stops_path)
    assert (
        trip_view.define_view_on_files(
            spark, trips_path, stops_path, strict=True
        ).count()
        == 1
    )

    table(spark, "stored_stops", [(2, 9, 7, "Holiday", 1)]).write.mode(
        "append"
    ).parquet(stops_path)
    with pytest.raises(Exception, match="Unknown service label: Holiday"):
        spark.table("FIXED_TRIP").collect()
    with pytest.raises(trip_view.UnknownServiceLabel):
        trip_view.define_view_on_files(spark, trips_path, stops_path, strict=True)
    assert trip_view.define_view_on_files(spark, trips_path, stops_path).count() == 1
    assert "1 stop rows have an unknown service label" in caplog.text
