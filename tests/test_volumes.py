"""Test each job's shuffle and write volume per reading, which determines its disk usage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from fleetloom.catalog import all_queries
from fleetloom.quality.casting import cast_breadcrumbs, rebuild_raw_record
from tests.builders import MONDAY, VALID_READING, readings, reports, table
from tests.support import to_multiset

TRIPS, READINGS_PER_TRIP = 100, 100
TOTAL_READINGS = TRIPS * READINGS_PER_TRIP


@pytest.fixture(scope="module")
def fleet_dir(spark, tmp_path_factory):
    """Write synthetic trips along one straight road as both raw and stored readings."""
    ids_df = spark.range(
        0, TOTAL_READINGS, numPartitions=spark.sparkContext.defaultParallelism
    )
    trip_id = expr(f"id DIV {READINGS_PER_TRIP}")
    step = col("id") % READINGS_PER_TRIP
    latitude = 40 + step / 10_000 + F.hash("id") / 1e15
    overrides = {"event_no_trip": trip_id, "meters": step, "act_time": 5 * step}
    # The first raw reading has a null latitude, which only the literal profile accepts.
    overrides["gps_latitude"] = when(col("id") > 0, latitude)
    raw_cols = (
        overrides.get(name, lit(default)).cast("string").alias(name)
        for name, default in VALID_READING.items()
    )
    metadata_cols = (col("id") * 50).alias("seq"), lit(MONDAY).alias("batch_id")
    stored_cols = {
        "tstamp": timestamp_seconds(5 * step),
        "latitude": latitude,
        "longitude": -119.25 + F.hash("id", "id") / 1e15,
        "direction": lit(0),
        "speed": lit(5.0),
        "trip_id": trip_id,
    }
    stops = [(i, i, 7, "Weekday", 0) for i in range(TRIPS)]
    tables = {
        "breadcrumb_records": ids_df.select(*metadata_cols, *raw_cols),
        "stop_records": reports(spark, {"trip_id": "1"}),
        "stored_breadcrumbs": ids_df.withColumns(stored_cols),
        "stored_stops": table(spark, "stored_stops", stops),
    }
    data_dir = tmp_path_factory.mktemp("fleet")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def per_reading(spark, fleet_dir):
    """Return a job runner that reports rows ``shuffled`` and bytes ``stored`` per reading."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    counter_names = {"shuffled": "shuffleRecordsWritten", "stored": "bytesWritten"}

    def read_counters() -> Counter:
        return Counter(
            {
                key: registry.counter(name).getCount()
                for key, name in counter_names.items()
            }
        )

    def measure_job(job: str) -> dict[str, float]:
        before = read_counters()
        assert all_queries()[job](spark, fleet_dir).collect()
        return {
            key: count / TOTAL_READINGS
            for key, count in (read_counters() - before).items()
        }

    return measure_job


def test_literal_profile_validates_in_one_shuffle(per_reading):
    # One shuffle for all rules, one to deduplicate and one to balance output file sizes.
    assert 1 <= per_reading("breadcrumb_literal_profile")["shuffled"] < 3.5


def test_literal_trip_view_shuffles_readings_only_during_load(per_reading):
    assert 1 <= per_reading("fixed_trip_literal_profile")["shuffled"] < 3.5


def test_profile_comparison_shuffles_at_most_once_per_profile(per_reading):
    assert 1 <= per_reading("rule_profile_differences")["shuffled"] < 2.5


def test_backfill_shuffles_no_more_than_second_load(per_reading):
    assert 1 <= per_reading("breadcrumb_backfill")["shuffled"] < 6.5


def test_upsert_validates_in_one_shuffle(per_reading):
    # Two shuffles each to copy the stored rows, deduplicate the clean rows and upsert them.
    assert 1 <= per_reading("breadcrumb_upsert")["shuffled"] < 6.5


def test_load_with_ids_validates_in_one_shuffle(per_reading):
    # Two shuffles each to deduplicate clean rows, append them with IDs and deduplicate the table.
    assert 1 <= per_reading("warehouse_load_and_uniquify")["shuffled"] < 6.5


def test_append_validates_in_one_shuffle(per_reading):
    # One shuffle to copy the stored rows; two each to deduplicate the clean rows and append them.
    assert 1 <= per_reading("breadcrumb_append_with_ids")["shuffled"] < 5.5


def test_readings_are_not_shuffled_for_trip_lengths_or_segment_selection(per_reading):
    assert 1 <= per_reading("route_shape_inference")["shuffled"] < 10.5


def test_anomaly_scoring_materializes_only_reused_data(per_reading):
    assert 1 <= per_reading("anomalous_trip_scores")["stored"] < 85


def test_load_deduplicates_and_partitions_output_in_one_shuffle(per_reading):
    assert 1 <= per_reading("fixed_trip_literal_profile")["shuffled"] < 2.5


def test_both_profiles_share_one_shuffle(per_reading):
    assert 1 <= per_reading("rule_profile_differences")["shuffled"] < 1.5


def test_backfill_shuffles_at_most_twice_per_load(per_reading):
    assert 1 <= per_reading("breadcrumb_backfill")["shuffled"] < 4.5


def test_raw_text_is_retained_only_for_non_canonical_records(spark):
    typed_df = cast_breadcrumbs(readings(spark, {"meters": "16"}, {"meters": "16.0"}))
    actual_df = typed_df.select(
        col("spelling").isNull(), rebuild_raw_record()["meters"]
    )
    assert to_multiset(actual_df) == {(True, "16"): 1, (False, "16.0"): 1}


def test_upsert_writes_without_extra_shuffle(per_reading):
    assert 1 <= per_reading("breadcrumb_upsert")["shuffled"] < 4.5


def test_deduplication_writes_without_extra_shuffle(per_reading):
    # One shuffle to copy the stored rows and one to deduplicate them.
    assert 1 <= per_reading("uniquify_breadcrumbs")["shuffled"] < 2.5


@pytest.mark.parametrize(
    "job", ["breadcrumb_append_with_ids", "warehouse_load_and_uniquify"]
)
def test_append_does_not_shuffle_after_assigning_ids(per_reading, job):
    assert 1 <= per_reading(job)["shuffled"] < 4.5
