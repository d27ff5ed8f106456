"""Test that history table appends, merges and deduplication are idempotent and atomic."""

import pytest

from fleetloom.plans.history import STOPS, MergedHistory, NumberedHistory
from fleetloom.schemas import STOP, to_ddl
from fleetloom.sources import files
from tests.builders import MONDAY, TUESDAY, table
from tests.support import to_multiset

LARGE_TRIP_ID = 5_000_000
EXISTING_ROWS = [
    (3, 1, 7, "Weekday", 0),
    (9, 1, 8, "Weekday", 0),
    (4, None, 7, None, 0),
    (5, LARGE_TRIP_ID, 7, None, 0),
]
INCOMING_ROWS = [
    (TUESDAY, 1, 2, 21, "Weekday", 0),
    (MONDAY, 900_000, 1, 11, "Weekday", 0),
    (MONDAY, 5, 2, 20, "Weekday", 0),
    (MONDAY, 6, None, 30, "Weekday", 0),
]


@pytest.fixture
def new(spark):
    return spark.createDataFrame(
        INCOMING_ROWS, f"batch_id date, arrival bigint, {to_ddl(STOP)}"
    )


@pytest.fixture
def begin(spark, tmp_path):
    def init_history(history_cls):
        history = history_cls(spark, str(tmp_path / "history"), STOPS)
        history.adopt(table(spark, "stored_stops", EXISTING_ROWS))
        return history

    return init_history


@pytest.mark.parametrize(
    "steps", [[[MONDAY, TUESDAY]], [[MONDAY], [MONDAY], [MONDAY, TUESDAY]]]
)
def test_ids_do_not_depend_on_how_batches_are_appended(begin, new, steps):
    for batch_ids in steps:
        begin(NumberedHistory).append(new.filter(new.batch_id.isin(batch_ids)))
    appended_df = begin(NumberedHistory).read().filter("batch_id IS NOT NULL")
    assert to_multiset(appended_df, "id", "route_id") == {
        (10, 20): 1,
        (11, 30): 1,
        (12, 11): 1,
        (13, 21): 1,
    }


def test_append_is_idempotent_after_deduplication(begin, new):
    history = begin(NumberedHistory)
    single_trip_df = new.filter("trip_id = 2")
    history.append(single_trip_df)
    history.uniquify()
    original_rows = to_multiset(history.read())
    history.append(single_trip_df)
    assert to_multiset(history.read()) == original_rows


@pytest.mark.parametrize(
    "steps", [[[MONDAY, TUESDAY]], [[TUESDAY], [MONDAY], [MONDAY]]]
)
def test_merge_is_order_independent_and_idempotent(begin, new, steps):
    for batch_ids in steps:
        begin(MergedHistory).merge(new.filter(new.batch_id.isin(batch_ids)))
    assert to_multiset(
        begin(MergedHistory).read(), "trip_id", "route_id", "outcome"
    ) == {
        (1, 11, "updated"): 1,
        (2, 21, "inserted"): 1,
        (None, 7, "kept"): 1,
        (None, 30, "inserted"): 1,
        (LARGE_TRIP_ID, 7, "kept"): 1,
    }


def test_merge_rewrites_only_affected_partitions(begin, new):
    history = begin(MergedHistory)
    original_files = set(history.read().inputFiles())
    history.merge(new.filter("trip_id = 1"))
    (replaced_file,) = original_files - set(history.read().inputFiles())
    (superseded_dir,) = history.table.superseded()
    assert len(original_files) == 3 and superseded_dir in replaced_file


def test_append_preserves_existing_files(begin, new):
    history = begin(NumberedHistory)
    original_files = set(history.read().inputFiles())
    history.append(new)
    assert (
        original_files < set(history.read().inputFiles())
        and not history.table.superseded()
    )


def test_deduplication_rewrites_only_partitions_with_new_rows(begin, new):
    history = begin(NumberedHistory)
    history.uniquify()
    original_files = set(history.read().inputFiles())
    history.append(new.filter("trip_id = 1"))
    history.uniquify()
    assert len(original_files - set(history.read().inputFiles())) == 1
    assert to_multiset(history.read().filter("trip_id = 1"), "route_id") == {(11,): 1}


def test_superseded_directories_contain_no_active_files(begin, new):
    history = begin(MergedHistory)
    for _ in range(2):
        history.merge(new)
    superseded_dirs = history.table.superseded()
    assert f"{history.table.path}/v00000002" in superseded_dirs
    assert not any(
        f"{directory}/" in file
        for directory in superseded_dirs
        for file in history.read().inputFiles()
    )


@pytest.mark.parametrize(
    "kind, change, rows_after",
    [
        (NumberedHistory, lambda history, incoming_df: history.uniquify(), 3),
        (NumberedHistory, NumberedHistory.append, 8),
        (MergedHistory, MergedHistory.merge, 5),
    ],
    ids=["uniquify", "append", "merge"],
)
def test_failed_commit_leaves_table_unchanged_and_can_be_retried(
    begin, new, monkeypatch, kind, change, rows_after
):
    def fail_commit(*_):
        raise OSError("connection lost")

    history = begin(kind)
    original_rows = to_multiset(history.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_text", fail_commit)
        change(history, new)
    assert to_multiset(history.read()) == original_rows
    change(history, new)
    assert history.read().count() == rows_after


def test_batch_with_mostly_null_partition_keys_is_fully_appended(spark, begin):
    rows = [
        (MONDAY, index, trip_id, index, None, 0)
        for index, trip_id in enumerate([None, 1, None])
    ]
    history = begin(NumberedHistory)
    history.append(
        spark.createDataFrame(rows, f"batch_id date, arrival bigint, {to_ddl(STOP)}")
    )
    appended_df = history.read().filter("batch_id IS NOT NULL")
    assert to_multiset(appended_df, "id", "trip_id") == {
        (10, None): 1,
        (11, 1): 1,
        (12, None): 1,
    }
