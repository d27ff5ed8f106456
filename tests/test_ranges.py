"""Tests for aggregations whose output is range-partitioned for writing."""

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, spark_partition_id

from fleetloom.operators.keyed import aggregate_by_key_range
from tests.support import to_multiset


def test_partitions_have_disjoint_key_ranges(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_df = spark.range(4_000).withColumn("key", col("id") % 1_000)
    counts_df = aggregate_by_key_range(
        input_df, ["key"], ["id"], lambda df: df.groupBy("key").count()
    )
    assert to_multiset(counts_df) == {(key, 4): 1 for key in range(1_000)}
    by_partition = counts_df.withColumn("task", spark_partition_id()).groupBy("task")
    ranges = sorted(
        by_partition.agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        ).collect()
    )
    assert len(ranges) == 8 and all(
        prev.high < curr.low for prev, curr in pairwise(ranges)
    )


def test_hot_key_is_aggregated_across_partitions_into_one_row(spark):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 0D WHEN 2 THEN -0D ELSE id END AS key"
    )
    input_df = spark.range(0, 120_000, numPartitions=8).selectExpr("id", key_expr)

    def count_rows_and_partitions(df):
        tagged_df = df.withColumn("task", spark_partition_id())
        return tagged_df.groupBy("key").agg(count("*"), size(collect_set("task")))

    rare_key_rows = {(key, 1, 1): 1 for key in range(3, 120_000, 4)}
    expected = rare_key_rows | {(None, 30_000, 8): 1, (0, 60_000, 8): 1}
    assert (
        to_multiset(
            aggregate_by_key_range(input_df, ["key"], ["id"], count_rows_and_partitions)
        )
        == expected
    )
