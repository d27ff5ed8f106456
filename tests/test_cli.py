"""End-to-end CLI tests on the smallest datasets."""

import datetime as dt

import pytest

from fleetloom.cli import main
from fleetloom.plans import tables
from fleetloom.plans.history import STOPS, MergedHistory, NumberedHistory
from fleetloom.sources.warehouse import Warehouse
from tests.builders import make_feed_body
from tests.support import run_duckdb_query, to_multiset


@pytest.fixture
def run(spark):
    return lambda command: main(command.split())


def test_publish_and_consume_matches_daily_run(spark, run, tiny_dir, tmp_path):
    run(f"run-daily --data {tiny_dir} --warehouse {tmp_path}/direct")
    for topic in ("breadcrumb_data", "stop_event"):
        options = f"--topic {topic} --topic-folder {tmp_path}/topics --warehouse {tmp_path}/live"
        run(f"publish --data {tiny_dir} {options}")
        run(f"consume {options}")
    batch, streaming = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("direct", "live")
    )
    for spec in (tables.BREADCRUMB, tables.TRIP, tables.STOP):
        assert (
            to_multiset(streaming.table(spec).read())
            == to_multiset(batch.table(spec).read())
            != {}
        )


def test_saved_files_are_loaded_replayed_and_dumped(run, warehouse, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/feed.json").write_text(make_feed_body({}))
    run(f"load-files {tmp_path}/saved --warehouse {warehouse.root}")
    assert warehouse.table(tables.TRIP).read().count() == 1
    topic_options = f"--topic breadcrumb_data --topic-folder {tmp_path}/topics"
    run(f"replay {tmp_path}/saved {topic_options}")
    run(f"watch dump {tmp_path}/dump --topic-folder {tmp_path}/topics")
    (dump_file,) = tmp_path.glob("dump/lines/topic=breadcrumb_data/part-*")
    assert f"[{dump_file.read_text().strip()}]" == make_feed_body({})


def test_save_files_preserves_response_bodies(run, odd_dir, tmp_path):
    run(f"save-files {tmp_path}/saved --data {odd_dir}")
    expected_bodies = run_duckdb_query(
        odd_dir, "SELECT body FROM feed_responses NATURAL JOIN usable_responses"
    )
    assert sorted((file.read_text(),) for file in tmp_path.glob("saved/*")) == sorted(
        expected_bodies
    )


def test_upsert_matches_append_then_deduplicate(spark, run, odd_dir, tmp_path):
    for command, table_dir in [
        ("append", "numbered"),
        ("uniquify", "numbered"),
        ("upsert", "merged"),
    ]:
        run(f"{command} Stop {tmp_path}/{table_dir} --data {odd_dir}")
    numbered_df = NumberedHistory(spark, f"{tmp_path}/numbered", STOPS).read()
    merged_df = MergedHistory(spark, f"{tmp_path}/merged", STOPS).read()
    assert (
        to_multiset(numbered_df, *STOPS.columns)
        == to_multiset(merged_df, *STOPS.columns)
        != {}
    )
    with pytest.raises(ValueError, match="other columns"):
        run(f"uniquify Trip {tmp_path}/numbered --data {odd_dir}")


def test_stream_rerun_writes_no_new_version(run, tiny_dir, tmp_path):
    for _ in range(2):
        run(f"track route-speeds {tmp_path}/speeds --data {tiny_dir}")
    assert len(list(tmp_path.glob("speeds/panes/v*"))) == 1


def test_runs_query_by_name(spark, run, tiny_dir, tmp_path):
    run(f"query daily_volume_check --data {tiny_dir} --output {tmp_path}/volumes")
    assert spark.read.parquet(f"{tmp_path}/volumes").filter("feed_missing").count() > 0
