"""Douglas-Peucker simplification of tracks of any length.

The algorithm splits a *span* of points at the point farthest from the segment between its
endpoints, then recurses on both halves. Spans that are too large for one task are split by
distributed aggregation until they fit; the rest of the recursion runs on arrays within each task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from fleetloom.functions.geo import METRES_PER_DEGREE, project_on_segment
from fleetloom.operators.keyed import lookup_join
from fleetloom.runtime import register_pickle_by_value, checkpoint_to_scratch

register_pickle_by_value(__name__)

POINTS_PER_TASK = 500_000

_SPAN_KEYS = ["trip_id", "span"]


def simplify_tracks(
    points: DataFrame, tolerance_m: float, points_per_task: int = POINTS_PER_TASK
) -> DataFrame:
    """Return the points needed to approximate each trip's track within ``tolerance_m``.

    ``points`` has ``id``, ``trip_id``, a ``tstamp`` that is unique in the trip, and a position.
    Distances use an equirectangular projection that is true to scale at the trip's first latitude.
    """
    pending = points.select(
        "id",
        "trip_id",
        unix_micros("tstamp").alias("micros"),
        "latitude",
        "longitude",
        # A span's ID is the timestamp of the split point that starts it.
        lit(-(2**63)).alias("span"),
        lit(None).cast("double").alias("plane_latitude"),
    )
    small_spans = []
    while not (
        oversized_spans := checkpoint_to_scratch(
            _find_oversized_spans(pending, points_per_task), "spans"
        )
    ).isEmpty():
        small_spans.append(
            lookup_join(
                pending, oversized_spans.select(*_SPAN_KEYS), _SPAN_KEYS, "left_anti"
            )
        )
        pending = checkpoint_to_scratch(
            _split(pending, oversized_spans, tolerance_m), "span-points"
        )

    spans = reduce(DataFrame.unionByName, small_spans, pending)
    sorted_points = spans.repartition(*_SPAN_KEYS).sortWithinPartitions(
        *_SPAN_KEYS, "micros"
    )
    simplified = sorted_points.mapInPandas(
        partial(_simplify_batches, tolerance_m=tolerance_m), spans.schema
    )
    tstamp = timestamp_micros("micros").alias("tstamp")
    # A split point starts one span and also ends the previous one, so drop the duplicate.
    return simplified.where("micros != span").select(
        "id", "trip_id", tstamp, "latitude", "longitude"
    )


def _find_oversized_spans(points: DataFrame, points_per_task: int) -> DataFrame:
    endpoint_aggs = (
        agg_func(axis, "micros").alias(f"{endpoint}_{axis}")
        for endpoint, agg_func in (("start", min_by), ("end", max_by))
        for axis in ("latitude", "longitude")
    )
    plane_latitude = coalesce(F.max("plane_latitude"), min_by("latitude", "micros"))
    spans = points.groupBy(*_SPAN_KEYS).agg(
        count("*").alias("size"), plane_latitude.alias("plane"), *endpoint_aggs
    )
    return spans.where(col("size") > points_per_task)


def _split(
    points: DataFrame, oversized_spans: DataFrame, tolerance_m: float
) -> DataFrame:
    """Split each oversized span once, or keep only its endpoints if it is within tolerance."""
    _, distance = project_on_segment("start_", "end_", col("plane"))
    split_points = (
        lookup_join(points, oversized_spans, _SPAN_KEYS, "inner")
        .groupBy(*_SPAN_KEYS, "plane")
        .agg(
            F.min(struct((-distance).alias("closeness"), "micros")).alias("farthest"),
            array(F.min("micros"), F.max("micros")).alias("ends"),
        )
    )
    span = col("span")
    micros = col("micros")
    split_micros = col("farthest.micros")
    is_within_tolerance = -col("farthest.closeness") <= tolerance_m
    new_spans = (
        when(is_within_tolerance, when(array_contains("ends", micros), array(span)))
        .when(micros < split_micros, array(span))
        .when(micros > split_micros, array(split_micros))
        .otherwise(array(span, split_micros))
    )
    return (
        lookup_join(
            points, checkpoint_to_scratch(split_points, "cuts"), _SPAN_KEYS, "inner"
        )
        .withColumn("span", explode(new_spans))
        .withColumn("plane_latitude", col("plane"))
        .select(*points.columns)
    )


def _simplify_batches(
    batches: Iterator[pd.DataFrame], tolerance_m: float
) -> Iterator[pd.DataFrame]:
    """Simplify sorted points, buffering the last span as it may continue in the next batch."""
    buffer = []
    for batch in batches:
        last_span_start = _find_span_starts(batch)[-1]
        if last_span_start > 0:
            yield _simplify_spans(
                pd.concat([*buffer, batch.iloc[:last_span_start]]), tolerance_m
            )
            buffer = []
        buffer.append(batch.iloc[last_span_start:])
    if buffer:
        yield _simplify_spans(pd.concat(buffer), tolerance_m)


def _find_span_starts(points: pd.DataFrame) -> np.ndarray:
    span_keys = points[_SPAN_KEYS].to_numpy()
    return np.flatnonzero(np.r_[True, (span_keys[1:] != span_keys[:-1]).any(axis=1)])


def _simplify_spans(points: pd.DataFrame, tolerance_m: float) -> pd.DataFrame:
    """Run Douglas-Peucker on complete spans, vectorising each recursion level across them."""
    first = _find_span_starts(points)
    last = np.r_[first[1:], len(points)] - 1
    plane_latitude = (
        points["plane_latitude"].fillna(points["latitude"]).to_numpy()[first]
    )
    scale = np.repeat(np.cos(np.radians(plane_latitude)), last - first + 1)
    x = METRES_PER_DEGREE * points["longitude"].to_numpy() * scale
    y = METRES_PER_DEGREE * points["latitude"].to_numpy()
    keep_mask = np.zeros(len(points), dtype=bool)
    keep_mask[first] = keep_mask[last] = True

    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        sizes = last - first - 1
        starts = np.cumsum(sizes) - sizes
        interior_idx = np.arange(sizes.sum()) + np.repeat(first + 1 - starts, sizes)
        dx = np.repeat(x[last] - x[first], sizes)
        dy = np.repeat(y[last] - y[first], sizes)
        px = x[interior_idx] - np.repeat(x[first], sizes)
        py = y[interior_idx] - np.repeat(y[first], sizes)
        length_sq = dx * dx + dy * dy
        fraction = np.clip(
            (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distance = np.sqrt((px - fraction * dx) ** 2 + (py - fraction * dy) ** 2)

        max_distance = np.maximum.reduceat(distance, starts)
        farthest_idx = np.where(
            distance == np.repeat(max_distance, sizes), interior_idx, len(points)
        )
        exceeds_tolerance = max_distance > tolerance_m
        split_idx = np.minimum.reduceat(farthest_idx, starts)[exceeds_tolerance]
        keep_mask[split_idx] = True
        first = np.r_[first[exceeds_tolerance], split_idx]
        last = np.r_[split_idx, last[exceeds_tolerance]]
    return points[keep_mask]
