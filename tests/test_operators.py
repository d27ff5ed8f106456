"""Tests that the skew-resistant operators match their naive reference implementations."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lag,
    lit,
    row_number,
    timestamp_seconds,
)

from fleetloom.operators.components import connected_components
from fleetloom.operators.keyed import (
    deduplicate_non_null_keys,
    latest_per_key,
    lookup_join,
)
from fleetloom.operators.medians import compute_median_bounds
from fleetloom.operators.proximity import proximity_join
from fleetloom.operators.sequence import (
    counter_block,
    flag_non_monotonic,
    flag_duplicates,
    group_total,
    with_window_measures,
    max_before,
    previous,
    sum_before,
)
from fleetloom.operators.sessions import label_sessions, merge_spans
from fleetloom.operators.shortest_paths import shortest_paths
from fleetloom.operators.simplify import simplify_tracks
from tests import brute_force
from tests.builders import NOON
from tests.support import to_multiset


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_window_measures_match_native_window_functions(spark, dice, block_size):
    data = [
        (dice.choice([1, 1, 2, None]), pos, dice.choice([None, *range(-4, 5)]))
        for pos in dice.sample(range(-200, 200), 150)
    ]
    df = spark.createDataFrame(data, "key int, place int, value int")
    value = col("value")
    measures = {
        "last": previous("value"),
        "total": sum_before(value),
        "top": max_before(value),
    }
    block = counter_block(col("place"), block_size)
    actual_df = with_window_measures(df, ["key"], ["place"], block, **measures)

    window = Window.partitionBy("key").orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    total = coalesce(F.sum(value).over(preceding), lit(0))
    expected_df = df.select(
        "*", lag(value).over(window), total, F.max(value).over(preceding)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_flags_non_monotonic_values_within_and_across_blocks(spark, block_size):
    series = {
        "flat": [1, 1, 1, 2],
        "early": [2, 1, 3, 4],
        "seam": [1, 5, 4, 6],
        "hole": [1, None],
    }
    data = [
        (key, pos, v) for key, values in series.items() for pos, v in enumerate(values)
    ]
    df = spark.createDataFrame(data, "key string, place int, value int")
    block = counter_block(col("place"), block_size)
    flagged_df = flag_non_monotonic(
        df, ["key"], "place", block, value="value", among=lit(True), flag="bad"
    )
    assert to_multiset(flagged_df.filter("bad"), "key") == {
        ("early",): 4,
        ("seam",): 4,
        ("hole",): 2,
    }


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_flags_duplicates_within_and_across_blocks(spark, dice, block_size):
    # Mostly increasing values, with late-arriving duplicates, nulls and ties in the sort column.
    data = [
        (
            dice.choice([1, None]),
            pos,
            dice.choice([None, pos // 9, *[pos // 3] * 4]),
            ok,
        )
        for pos in [*range(150), *range(0, 150, 5)]
        for ok in [dice.choice([True, True, True, False, None])]
    ]
    df = spark.createDataFrame(data, "key int, place int, value int, ok boolean")
    block = counter_block(col("place"), block_size)
    clock = expr("nvl(value DIV 2, 20)")
    actual_df = flag_duplicates(
        df,
        ["key"],
        "place",
        block,
        value="value",
        clock=clock,
        among=col("ok"),
        flag="copy",
    )
    row_num = row_number().over(
        Window.partitionBy("key", "value", "ok").orderBy("place")
    )
    expected_df = df.select("*", (col("ok") & (row_num > 1)).eqNullSafe(True))
    assert to_multiset(actual_df, *df.columns, "copy") == to_multiset(expected_df)


@pytest.mark.parametrize("block_size", [1, 7])
def test_group_total_matches_window_sum(spark, dice, block_size):
    data = [
        (dice.choice([1, 2, None]), pos, dice.choice([None, 1, 5])) for pos in range(60)
    ]
    df = spark.createDataFrame([*data, (3, 0, None)], "key int, place int, value int")
    block = counter_block(col("place"), block_size)
    actual_df = with_window_measures(
        df, ["key"], ["place"], block, total=group_total(col("value"))
    )
    assert to_multiset(actual_df) == to_multiset(
        df.select("*", F.sum("value").over(Window.partitionBy("key")))
    )


def test_deduplication_keeps_null_keys_and_is_idempotent(spark):
    data = [(1, 5, "old"), (2, 5, None), (3, None, "a"), (4, None, "a")]
    df = spark.createDataFrame(data, "id int, key int, value string")
    deduped_df = deduplicate_non_null_keys(df, ["key"], ["id"])
    assert (
        to_multiset(deduped_df)
        == to_multiset(deduplicate_non_null_keys(deduped_df, ["key"], ["id"]))
        == Counter(data[1:])
    )


def test_lookup_join_uses_skew_join_when_table_cannot_be_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 0) AS key"
    )
    labels_df = latest_per_key(df.withColumnRenamed("id", "label"), ["key"], ["label"])
    joined_df = lookup_join(df, labels_df, ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_median_bounds_are_exact(spark, dice):
    groups = {
        n: [dice.choice([0.0, dice.uniform(0, 5)]) for _ in range(n)]
        for n in range(1, 40)
    }
    df = spark.createDataFrame(
        [(k, v) for k in groups for v in groups[k]], ["key", "value"]
    )
    expected = [
        (k, statistics.median_low(v), statistics.median_high(v))
        for k, v in groups.items()
    ]
    assert to_multiset(
        compute_median_bounds(df, ["key"], "value", floor("value"))
    ) == Counter(expected)


def test_session_gap_threshold_is_inclusive(spark):
    seconds = [0, 0, 10, 20, 30.000001, 39, 100]
    data = [("k", NOON + dt.timedelta(seconds=offset)) for offset in seconds]
    df = spark.createDataFrame(data, ["k", "at"])
    labelled = label_sessions(df, ["k"], "at", 10).orderBy("at").collect()
    assert [row.session_no for row in labelled] == [1, 1, 1, 1, 2, 2, 3]


def test_merge_spans_handles_nested_intervals(spark):
    spans = [(0, 100), (20, 21), (50, 51), (110, 110), (121, 121)]
    data = [
        ("k", *(NOON + dt.timedelta(seconds=bound) for bound in span), 1)
        for span in spans
    ]
    spans_df = spark.createDataFrame(data, ["k", "first_time", "last_time", "n"])
    assert to_multiset(merge_spans(spans_df, ["k"], 10, ["n"]), "n") == {
        (4,): 1,
        (1,): 1,
    }


@pytest.mark.parametrize(
    "north, east, width", [(40, -119, 0.02), (0, 180, 0.02), (89.99, 0, 180)]
)
def test_proximity_join_returns_each_pair_within_radius_once(
    spark, dice, north, east, width
):
    points = [
        (
            north + dice.uniform(-0.01, 0.01),
            (east + dice.uniform(-width, width) + 180) % 360 - 180,
        )
        for _ in range(400)
    ]
    data = [(n, *point) for n, point in enumerate(points)]
    df = spark.createDataFrame(data, ["n", "latitude", "longitude"])
    expected = Counter(
        (i, j)
        for i, a in enumerate(points)
        for j, b in enumerate(points)
        if brute_force.great_circle_metres(a, b) <= 100
    )
    assert len(expected) > len(points)
    for cell_rows in (None, 3):
        assert (
            to_multiset(
                proximity_join(df, df, [], 100, cell_rows=cell_rows), "n", "other_n"
            )
            == expected
        )


@pytest.mark.parametrize("last_edges", [0, 100_000])
def test_connected_components_merge_across_partitions(
    spark, dice, configure, monkeypatch, last_edges
):
    monkeypatch.setattr("fleetloom.operators.components._LAST_EDGES", last_edges)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = [(n, n + 1) for n in range(600)]
    star = [(-1, 2**62 + n) for n in range(300)]
    random_edges = [
        (dice.randrange(1_000, 1_400), dice.randrange(1_000, 1_400)) for _ in range(200)
    ]
    edges = [*chain, *star, *random_edges, (5_000, 5_000)]
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, ["src", "dst"])
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_shortest_paths_can_exit_and_reenter_tile(spark, dice):
    edges = [
        (dice.randrange(60), dice.randrange(60), dice.randrange(20)) for _ in range(200)
    ]
    edges.append((99, 0, 1))
    edges_df = spark.createDataFrame(edges, ["src", "dst", "cost"])
    actual_df = shortest_paths(
        edges_df, spark.range(1).toDF("node"), lambda node: floor(node / 20)
    )
    assert dict(actual_df.collect()) == brute_force.bellman_ford(edges, 0)


@pytest.mark.parametrize("points_per_task", [90, 10_000])
def test_simplification_does_not_depend_on_task_size(
    spark, dice, configure, points_per_task
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    points = []
    random_walks = [(1, 1e-4), (2, 1e-4), (300, 1e-4), (200, 0), (50, 3e-4)]
    for trip, (num_points, step_size) in enumerate(random_walks):
        latitude, longitude = 60.0, 10.0
        for _ in range(num_points):
            latitude += dice.uniform(-step_size, step_size)
            longitude += dice.uniform(-step_size, 2 * step_size)
            points.append((len(points), trip, latitude, longitude))
    df = spark.createDataFrame(points, ["id", "trip_id", "latitude", "longitude"])
    tracks_df = df.withColumn("tstamp", timestamp_seconds("id"))
    simplified_df = simplify_tracks(tracks_df, 15, points_per_task)
    assert sorted(
        row.id for row in simplified_df.collect()
    ) == brute_force.douglas_peucker_ids(points, 15)
