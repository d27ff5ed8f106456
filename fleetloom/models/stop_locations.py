"""Infer each route's stops by clustering the points where its buses are stationary.

1. Aggregate stationary points into candidates on a grid of a few metres, which reduces even a
   terminus to a few rows.
2. For each route and tile, greedily select stops at a minimum spacing, highest point count first.
   Resolve conflicts between neighbouring tiles in favour of the higher count, then repeat for any
   candidates left uncovered.
3. Drop the stops with the lowest support, which are mostly traffic delays and GPS outliers.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, struct, xxhash64

from fleetloom.analytics.points import POSITION
from fleetloom.functions.geo import to_ecef
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.proximity import proximity_join
from fleetloom.operators.sequence import with_window_measures, sum_before
from fleetloom.runtime import register_pickle_by_value, checkpoint_to_scratch

register_pickle_by_value(__name__)

SUPPORT_RADIUS_M = 30.0
SPACING_M = 25.5
# The cell diagonal plus the spacing is below the support radius, so a stop that covers a
# candidate is supported by all of that candidate's points.
_CELL_SIZE_M = 2.5
_TILE_SIZE_M = 1_000.0

_AXES = ["x", "y", "z"]
_STOP_KEYS = ["route_id", *POSITION]


def discover_stops(
    stationary_points: DataFrame, max_noise_fraction: float = 0.05
) -> DataFrame:
    """Return each route's stops, numbered south to north, with their support count in ``points``.

    ``stationary_points`` has ``route_id`` and a position. A point supports its route's nearest stop
    within the support radius; at most ``max_noise_fraction`` of a route's points support none.
    """
    locations = checkpoint_to_scratch(
        stationary_points.groupBy(*_STOP_KEYS).agg(count("*").alias("points")),
        "standing",
    )
    stops = checkpoint_to_scratch(
        _drop_low_support_stops(
            _select_stops(_aggregate_candidates(locations)), max_noise_fraction
        ),
        "stops",
    )

    nearest_stop = F.min(
        struct("distance_m", "other_latitude", "other_longitude")
    ).alias("stop")
    matches = proximity_join(locations, stops, ["route_id"], SUPPORT_RADIUS_M)
    stop_support = (
        matches.groupBy(*locations.columns)
        .agg(nearest_stop)
        .groupBy(
            "route_id", *(col(f"stop.other_{axis}").alias(axis) for axis in POSITION)
        )
        .agg(F.sum("points").alias("points"))
    )
    lat_bucket = floor(col("latitude") * 10)
    numbered = with_window_measures(
        stop_support, ["route_id"], POSITION, lat_bucket, earlier=sum_before(lit(1))
    )
    return numbered.selectExpr(
        "route_id", "int(earlier + 1) AS stop_no", *POSITION, "points"
    )


def _aggregate_candidates(locations: DataFrame) -> DataFrame:
    cell = (floor(axis / _CELL_SIZE_M) for axis in to_ecef())
    candidates = locations.groupBy("route_id", *cell).agg(
        F.min(struct(*POSITION)).alias("place"), F.sum("points").alias("points")
    )
    return candidates.select("route_id", "place.*", "points")


def _select_stops(spots: DataFrame) -> DataFrame:
    """Select stops that respect the spacing and cover all candidates, with their point counts."""
    accepted_dfs = []
    while True:
        tile_stops = checkpoint_to_scratch(_select_stops_by_tile(spots), "picks")
        conflicts = proximity_join(tile_stops, tile_stops, ["route_id"], SPACING_M)
        rejected = conflicts.where(
            "(points, latitude, longitude) < (other_points, other_latitude, other_longitude)"
        )
        accepted = checkpoint_to_scratch(
            tile_stops.join(rejected, _STOP_KEYS, "left_anti"), "picks"
        )
        accepted_dfs.append(accepted)
        covered = proximity_join(spots, accepted, ["route_id"], SPACING_M)
        spots = checkpoint_to_scratch(
            spots.join(covered, _STOP_KEYS, "left_anti"), "spots"
        )
        if spots.isEmpty():
            return reduce(DataFrame.unionByName, accepted_dfs)


def _select_stops_by_tile(spots: DataFrame) -> DataFrame:
    tile = xxhash64(*(floor(col(axis) / _TILE_SIZE_M) for axis in _AXES))
    tiled = spots.withColumns(dict(zip(_AXES, to_ecef()))).withColumn("tile", tile)
    # The data is small but CPU-intensive, so set the partition count to prevent AQE coalescing.
    num_partitions = spots.sparkSession.sparkContext.defaultParallelism
    tiles = tiled.repartition(num_partitions, "route_id", "tile").groupBy(
        "route_id", "tile"
    )
    return tiles.applyInPandas(_select_stops_in_tile, spots.schema)


def _select_stops_in_tile(spots: pd.DataFrame) -> pd.DataFrame:
    """Greedily cluster candidates by point count and select the one nearest each centroid."""
    spots = spots.sort_values(["points", *POSITION], ascending=False)
    coords = spots[_AXES].to_numpy()
    point_counts = spots["points"].to_numpy()

    def compute_distances(indices: np.ndarray, origin: np.ndarray) -> np.ndarray:
        return np.linalg.norm(coords[indices] - origin, axis=1)

    selected, support_counts = [], []
    remaining = np.arange(len(spots))
    while len(remaining):
        cluster = remaining[
            compute_distances(remaining, coords[remaining[0]]) <= SPACING_M
        ]
        centroid = np.average(coords[cluster], axis=0, weights=point_counts[cluster])
        selected.append(cluster[compute_distances(cluster, centroid).argmin()])
        is_covered = compute_distances(remaining, coords[selected[-1]]) <= SPACING_M
        support_counts.append(point_counts[remaining[is_covered]].sum())
        remaining = remaining[~is_covered]
    return spots[_STOP_KEYS].iloc[selected].assign(points=support_counts)


def _drop_low_support_stops(stops: DataFrame, max_noise_fraction: float) -> DataFrame:
    """Drop each route's lowest-support stops, up to ``max_noise_fraction`` of its points."""
    support_levels = stops.groupBy("route_id", "points").agg(
        F.sum("points").alias("mass")
    )
    route_window = Window.partitionBy("route_id")
    cumulative_fraction = F.sum("mass").over(route_window.orderBy("points")) / F.sum(
        "mass"
    ).over(route_window)
    retained_levels = support_levels.withColumn("share", cumulative_fraction).where(
        col("share") > max_noise_fraction
    )
    return lookup_join(
        stops, retained_levels, ["route_id", "points"], "left_semi"
    ).select(*_STOP_KEYS)
