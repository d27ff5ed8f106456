"""Tests for the physical plan properties that the jobs need to scale to large datasets."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from fleetloom.catalog import all_queries
from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.runtime import cached, scratch_path, checkpoint_to_scratch
from fleetloom.settings import RuleProfile, Settings
from fleetloom.sources.feeds import split_responses
from fleetloom.sources.inputs import read_table
from fleetloom.sources.warehouse import TableSpec
from tests.builders import (
    MONDAY,
    VALID_READING,
    VALID_STOP_RECORD,
    make_feed_body,
    table,
)
from tests.support import to_multiset

# The JVM does not JIT-compile larger methods, which makes parsing three times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


def get_executed_plan(df, capsys, mode="simple"):
    """Execute the DataFrame and return its final physical plan as text."""
    df.collect()
    df.explain(mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "result", ["breadcrumbs", "trips", "report", "audits", "quarantine"]
)
def test_validation_scans_and_parses_input_once(spark, tiny_dir, capsys, result):
    validation = check_breadcrumbs(read_table(spark, tiny_dir, "breadcrumb_records"))
    assert (
        get_executed_plan(getattr(validation, result)(), capsys).count("FileScan") == 1
    )


def test_generated_parsing_code_is_within_jit_size_limit(spark, tiny_dir, capsys):
    raw_df = read_table(spark, tiny_dir, "breadcrumb_records").withColumn(
        "origin", col("seq") % 4
    )
    breadcrumbs_df = check_breadcrumbs(raw_df).breadcrumbs()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_executed_plan(breadcrumbs_df, capsys, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name, tables_read",
    [
        ("trip_summary", 3),
        ("track_gaps_and_jumps", 1),
        ("trip_resample", 1),
        ("dwell_episodes", 1),
        ("stop_segment_times", 1),
        ("vehicle_daily_distance", 1),
        ("vehicle_sensor_health", 1),
        ("vehicle_layovers", 2),
        ("route_headways", 2),
        ("peak_trips_in_service", 2),
        ("bus_bunching", 2),
        ("speed_map_grid", 1),
        ("breadcrumb_message_decode", 1),
        ("message_schema_drift", 1),
    ],
)
def test_queries_scan_each_table_once_and_stay_distributed(
    spark, sample_dir, capsys, name, tables_read
):
    plan = get_executed_plan(all_queries()[name](spark, sample_dir), capsys)
    assert plan.count("FileScan") == tables_read
    dedup_shuffle_count = plan.count("- Exchange hashpartitioning(_hash")
    assert dedup_shuffle_count <= 2, "validation runs more than once"
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("profile", RuleProfile)
@pytest.mark.parametrize(
    "record, validate",
    [
        (
            VALID_READING,
            lambda raw_df, settings: check_breadcrumbs(raw_df, settings).readings,
        ),
        (
            VALID_STOP_RECORD,
            lambda raw_df, settings: check_stops(raw_df, settings).records,
        ),
    ],
    ids=["breadcrumbs", "stops"],
)
def test_batch_skewed_by_trip_is_balanced_across_partitions(
    spark, profile, record, validate
):
    fields = {name: lit(value) for name, value in record.items()}
    trip_id = expr("string(IF(id % 3 = 0, 0, id))")
    overrides = {
        "event_no_trip": trip_id,
        "meters": expr("string(id)"),
        "trip_id": trip_id,
    }
    fields |= {name: column for name, column in overrides.items() if name in record}
    fields |= {"seq": col("id") * 500, "batch_id": lit(1)}
    raw_df = spark.range(0, 30_000, numPartitions=8).withColumns(fields)
    with cached(validate(raw_df.drop("id"), Settings(profile=profile))) as validated_df:
        partition_sizes = [
            n for _, n in validated_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_heavily_duplicated_message_is_balanced_across_partitions(spark):
    fields = {name: lit(value) for name, value in VALID_READING.items()}
    raw_df = spark.range(0, 30_000, numPartitions=8).select(
        (col("id") * 500).alias("seq")
    )
    validation = check_breadcrumbs(raw_df.withColumns(fields | {"batch_id": lit(1)}))
    with cached(validation.readings) as validated_df:
        assert to_multiset(validated_df, "rule") == {(None,): 1, ("repeat",): 29_999}
        assert (
            max(to_multiset(validated_df, spark_partition_id()).values()) < 30_000 / 4
        )


def test_split_responses_scans_input_once(spark, tiny_dir, capsys):
    elements_df = split_responses(read_table(spark, tiny_dir, "feed_responses"))
    assert get_executed_plan(elements_df, capsys).count("FileScan") == 1


def test_large_response_elements_are_balanced_across_partitions(spark):
    body = make_feed_body(*[{}] * 16_000)
    responses_df = table(
        spark, "feed_responses", [(1, MONDAY, 1, 200, body), (2, MONDAY, 1, 0, None)]
    )
    elements_df = split_responses(responses_df).withColumn("task", spark_partition_id())
    assert to_multiset(elements_df, "record_no") == {
        (record_no,): 1 for record_no in [*range(16_000), None]
    }
    assert (
        max(to_multiset(elements_df, "task").values())
        < 2 * 16_000 / spark.sparkContext.defaultParallelism
    )


def test_large_daily_partition_is_written_in_parallel(spark, warehouse, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    output_table = warehouse.table(
        TableSpec("numbers", {"id": "bigint"}, sorted_by=["id"])
    )
    output_table.write(
        spark.range(0, 80_000, numPartitions=8).withColumn("batch_id", lit(MONDAY))
    )
    assert len(output_table.read().inputFiles()) == 8


def test_date_filter_prunes_wide_table_partitions(spark, tiny_dir, capsys):
    wide_df = all_queries()["breadcrumbs_with_route"](spark, tiny_dir)
    plan = get_executed_plan(wide_df.filter("local_date = DATE '2023-11-01'"), capsys)
    assert re.search(r"PartitionFilters: \[.*local_date#\d+ = 2023-11-01", plan)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "a")


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "a") != scratch_path(spark, "a")
    assert all(
        checkpoint_dir in file
        for file in checkpoint_to_scratch(spark.range(3), "a").inputFiles()
    )
