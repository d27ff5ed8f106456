"""Health checks on topic messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    map_keys,
    map_values,
    reverse,
    transform,
    when,
)

from fleetloom.functions.json_text import object_members
from fleetloom.operators.barriers import parse_once
from fleetloom.operators.sequence import counter_block, with_window_measures, previous
from fleetloom.operators.sessions import label_sessions
from fleetloom.schemas import MESSAGE_ID
from fleetloom.sources.records import BREADCRUMB_FEED, STOP_FEED, payload_text

IDLE_GAP_SECONDS = 10


def label_idle_batches(
    messages: DataFrame, gap_seconds: int = IDLE_GAP_SECONDS
) -> DataFrame:
    """Sessionise each topic's messages into batches, split at gaps longer than ``gap_seconds``."""
    deduplicated = messages.select(*MESSAGE_ID, "msg_time").distinct()
    return label_sessions(deduplicated, ["topic"], "msg_time", gap_seconds).selectExpr(
        *MESSAGE_ID, "session_no AS batch_no", "session_start AS batch_start"
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report redeliveries, missing offsets and offset gaps per topic partition."""
    partition_keys = ["topic", "msg_partition"]
    offset = col("msg_offset")
    delivery_counts = messages.groupBy(*MESSAGE_ID).count()
    with_previous_offset = with_window_measures(
        delivery_counts,
        partition_keys,
        ["msg_offset"],
        counter_block(offset),
        before=previous("msg_offset"),
    )
    return with_previous_offset.groupBy(*partition_keys).agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - count("*") + 1).alias("missing_offsets"),
        count_if(offset - col("before") > 1).alias("holes"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each topic's top-level JSON keys, when they were seen and whether they are decoded.

    There are few distinct message shapes, so messages are aggregated by shape before exploding keys.
    """
    parsed = parse_once(messages, "members", object_members(payload_text()))
    message_shapes = parsed.filter("members IS NOT NULL").select(
        *MESSAGE_ID,
        "msg_time",
        map_keys("members").alias("names"),
        transform(map_values("members"), lambda value: value.isNull()).alias("nulls"),
    )
    shape_counts = (
        message_shapes.distinct()
        .groupBy("topic", "names", "nulls")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        # Reverse the arrays so that a duplicate key is counted once, using its last value.
        .withColumns({"names": reverse("names"), "nulls": reverse("nulls")})
    )
    key = col("json_key")
    is_null = element_at("nulls", array_position("names", key).cast("int"))
    is_expected = lit(False)
    for feed in (BREADCRUMB_FEED, STOP_FEED):
        is_expected |= (col("topic") == feed.topic) & key.isin(feed.json_keys)
    return (
        shape_counts.withColumn("json_key", explode(array_distinct("names")))
        .groupBy("topic", "json_key")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(when(is_null, col("messages")).otherwise(0)).alias("null_values"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", is_expected)
    )
