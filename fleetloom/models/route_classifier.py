"""Classify a trip's route from its GPS track.

A track's features (the ``sign`` column) are hashes of each grid cell and heading it passed through,
plus its pair of start and end cells. Each feature votes for the most frequent route among the
training trips that have it, weighted by their agreement. The model has one row per feature, so a
hub shared by all routes causes no join fan-out.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from fleetloom.functions.geo import has_valid_coordinates, grid_cell
from fleetloom.operators.keyed import lookup_join

_STREET_CELLS_PER_DEGREE = 2_000
_TERMINUS_CELLS_PER_DEGREE = 1_000
_SECTOR_DEGREES = 30
_TERMINI_WEIGHT = 10.0


def extract_track_features(breadcrumbs: DataFrame) -> DataFrame:
    """Return distinct features (``trip_id``, ``sign``, ``weight``) from timestamped positions."""
    readings = breadcrumbs.dropna(subset=["trip_id", "tstamp"]).filter(
        has_valid_coordinates()
    )
    heading_sector = floor(col("direction") / _SECTOR_DEGREES)
    cell_heading_hash = xxhash64(
        *grid_cell(_STREET_CELLS_PER_DEGREE).values(), heading_sector
    )
    cell_features = readings.select(
        "trip_id", cell_heading_hash.alias("sign")
    ).distinct()

    cell_hash = xxhash64(*grid_cell(_TERMINUS_CELLS_PER_DEGREE).values())
    timestamped_cell = struct("tstamp", cell_hash.alias("place"))
    terminus_features = readings.groupBy("trip_id").agg(
        xxhash64(
            F.min(timestamped_cell)["place"], F.max(timestamped_cell)["place"]
        ).alias("sign")
    )
    return cell_features.withColumn("weight", lit(1.0)).unionByName(
        terminus_features.withColumn("weight", lit(_TERMINI_WEIGHT))
    )


@dataclass(frozen=True)
class RouteClassifier:
    """Weighted-vote classifier. Trips with no known feature get the most frequent route."""

    votes: DataFrame
    commonest: DataFrame

    @classmethod
    def fit(cls, features: DataFrame, routes: DataFrame) -> "RouteClassifier":
        """Fit on the trips labelled with a ``route_id`` in ``routes``."""
        counts = (
            lookup_join(features, routes, ["trip_id"], "inner")
            .groupBy("sign", "route_id")
            .count()
        )
        top_route = min_by("route_id", struct(-col("count"), "route_id"))
        # Smooth the denominator so that a feature seen only once does not get full confidence.
        agreement = F.max("count") / (F.sum("count") + 1)
        votes = counts.groupBy("sign").agg(
            top_route.alias("route_id"), agreement.alias("agreement")
        )
        return cls(votes, routes.groupBy("route_id").count().agg(top_route))

    def predict(self, features: DataFrame) -> DataFrame:
        """Return ``predicted_route`` per trip in ``features``; null only if the model is empty."""
        score = F.sum(col("weight") * col("agreement") ** 2).alias("score")
        scores = (
            lookup_join(features, self.votes, ["sign"])
            .groupBy("trip_id", "route_id")
            .agg(score)
        )
        best_route = max_by("route_id", struct("score", "route_id")).alias("best")
        predicted = coalesce("best", self.commonest.scalar()).alias("predicted_route")
        return scores.groupBy("trip_id").agg(best_route).select("trip_id", predicted)
