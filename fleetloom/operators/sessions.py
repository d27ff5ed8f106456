"""Sessionisation: group rows into sessions separated by an inactivity gap.

Rows that start in the same gap-sized time slot always share a session, so rows are first
aggregated by slot and only the slots are sorted. The number of slots is bounded by the time range,
however many rows a key has. ``session_window`` would instead sort all rows of a key in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fleetloom.functions.clock import seconds_between, time_bucket
from fleetloom.operators.keyed import lookup_join


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge spans from ``first_time`` to ``last_time`` that are at most ``gap_seconds`` apart.

    The ``sum_cols`` columns are summed. The result has the same columns as the input, so it can
    be merged again with spans that arrive later.
    """
    sessions = _assign_slot_sessions(spans, keys, gap_seconds, sum_cols).groupBy(
        *keys, "session_no"
    )
    return sessions.agg(*_span_aggregates(sum_cols)).drop("session_no")


def label_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``session_no``, numbered from 1 per key, and ``session_start`` to every row."""
    spans = df.withColumns({"first_time": col(time_col), "last_time": col(time_col)})
    slot_sessions = _assign_slot_sessions(spans, keys, gap_seconds, []).drop(
        "first_time", "last_time"
    )
    with_slot = df.withColumn("_slot", time_bucket(time_col, gap_seconds))
    return lookup_join(with_slot, slot_sessions, [*keys, "_slot"]).drop("_slot")


def _span_aggregates(sum_cols: Sequence[str]) -> list:
    bounds = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    return [*bounds, *(F.sum(name).alias(name) for name in sum_cols)]


def _assign_slot_sessions(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    slot = time_bucket("first_time", gap_seconds).alias("_slot")
    slots = spans.groupBy(*keys, slot).agg(*_span_aggregates(sum_cols))
    slot_window = Window.partitionBy(*keys).orderBy("_slot")
    previous_end = F.max("last_time").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        seconds_between(previous_end, "first_time") > gap_seconds, lit(True)
    )
    running_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return slots.withColumn(
        "session_start", when(is_new_session, col("first_time"))
    ).withColumns(
        {
            "session_no": count("session_start").over(running_window),
            "session_start": F.max("session_start").over(running_window),
        }
    )
