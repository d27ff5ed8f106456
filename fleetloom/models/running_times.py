"""Predict a trip's duration before departure and its remaining time while under way.

Both models are lookup tables of medians. Medians minimise the absolute error and are robust to
tracks that were truncated or extended by an outlier timestamp. Cases not covered by the training
trips fall back to a coarser table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from fleetloom.analytics.points import join_points_to_trips
from fleetloom.analytics.routes import LINE_KEY
from fleetloom.functions.clock import local_hour, seconds_between
from fleetloom.functions.geo import has_gps_fix, grid_cell
from fleetloom.operators.keyed import lookup_join

# An estimate from this many trips gets a weight of 0.5; the rest goes to the coarser table.
_PRIOR_TRIPS = 5
_CELLS_PER_DEGREE = 2_000

_PERIOD_KEYS = ["service_key", "hour"]
_CELL_KEYS = [*LINE_KEY, "cell_y", "cell_x"]


def _approx_median(value: Column | str) -> Column:
    return percentile_approx(value, 0.5, 1_000)


def _shrinkage_weight() -> Column:
    return count("*") / (count("*") + _PRIOR_TRIPS)


@dataclass(frozen=True)
class DurationModel:
    """Median trip duration per route, scaled by direction and time-of-day factors."""

    overall: DataFrame
    routes: DataFrame
    directions: DataFrame
    periods: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit on trips with route, direction, service key, ``start_time`` and ``duration_s``."""
        route_medians = trips.groupBy("route_id").agg(
            _approx_median("duration_s").alias("route_s")
        )
        enriched = lookup_join(trips, route_medians, ["route_id"]).withColumn(
            "hour", local_hour("start_time")
        )
        ratio = coalesce(try_divide("duration_s", "route_s"), lit(1.0))
        factor = 1 + (_approx_median(ratio) - 1) * _shrinkage_weight()
        return cls(
            trips.agg(_approx_median("duration_s")),
            route_medians,
            enriched.groupBy(*LINE_KEY).agg(factor.alias("direction_factor")),
            enriched.groupBy(*_PERIOD_KEYS).agg(factor.alias("period_factor")),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_s``, which is null only if the model is empty."""
        enriched = lookup_join(
            trips.withColumn("hour", local_hour("start_time")),
            self.periods,
            _PERIOD_KEYS,
        )
        enriched = lookup_join(
            lookup_join(enriched, self.directions, LINE_KEY), self.routes, ["route_id"]
        )
        enriched = enriched.fillna(1.0, ["direction_factor", "period_factor"])
        baseline_s = coalesce("route_s", self.overall.scalar())
        predicted = baseline_s * col("direction_factor") * col("period_factor")
        return enriched.select(*trips.columns, predicted.alias("predicted_s"))


def _with_grid_cell(points: DataFrame) -> DataFrame:
    cell = grid_cell(_CELLS_PER_DEGREE)
    return points.withColumns(
        {name: when(has_gps_fix(), axis) for name, axis in cell.items()}
    )


@dataclass(frozen=True)
class ArrivalModel:
    """Median remaining time per route, direction and grid cell.

    Unseen cells fall back to the route's median duration minus the elapsed time.
    """

    overall: DataFrame
    routes: DataFrame
    places: DataFrame

    @classmethod
    def fit(cls, points: DataFrame, trips: DataFrame) -> "ArrivalModel":
        """Fit on the points of ``trips``, which need route, direction and timing columns."""
        trip_points = join_points_to_trips(
            _with_grid_cell(points.filter(has_gps_fix())), trips
        )
        # Count each trip once per cell, regardless of its dwell time.
        remaining_s = avg(seconds_between("tstamp", "end_time")).alias("to_go_s")
        trip_cells = trip_points.groupBy(*_CELL_KEYS, "trip_id").agg(remaining_s)
        return cls(
            trips.agg(_approx_median("duration_s")),
            trips.groupBy("route_id").agg(
                _approx_median("duration_s").alias("route_s")
            ),
            trip_cells.groupBy(*_CELL_KEYS).agg(
                _approx_median("to_go_s").alias("to_go_s")
            ),
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``predicted_s`` to points with their trip's route, direction and ``start_time``."""
        enriched = lookup_join(
            lookup_join(_with_grid_cell(points), self.places, _CELL_KEYS),
            self.routes,
            ["route_id"],
        )
        baseline_s = coalesce("route_s", self.overall.scalar())
        remaining_s = baseline_s - seconds_between("start_time", "tstamp")
        predicted = coalesce(
            "to_go_s", when(remaining_s < 0, 0.0).otherwise(remaining_s)
        )
        return enriched.select(*points.columns, predicted.alias("predicted_s"))
