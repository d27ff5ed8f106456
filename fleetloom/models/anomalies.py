"""Trip anomaly scoring, based on deviation from the baseline for each route and direction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from fleetloom.analytics.points import has_plausible_speed, hour_bucket
from fleetloom.analytics.routes import LINE_KEY
from fleetloom.functions.clock import seconds_between
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.sequence import with_window_measures, sum_before

# The columns of a snapped point that scoring requires.
SCORED_COLUMNS = [
    "trip_id",
    "tstamp",
    "speed",
    *LINE_KEY,
    "along_m",
    "offset_m",
    "length_m",
]

# Per anomaly type: the feature that detects it, whether high (1) or low (-1) values are anomalous,
# and a minimum spread, so that noise on very uniform routes does not cause false positives.
_SYMPTOMS = {
    "detour": ("detour_m", 1, 10.0),
    "speed_profile": ("speed_gap_mph", 1, 1.0),
    "overrun": ("duration_s", 1, 30.0),
    "standstill": ("standing_share", 1, 0.05),
    "partial_run": ("covered_share", -1, 0.05),
}
_IQR_IN_SIGMAS = 1.349

# Detour thresholds: the minimum number of consecutive points, and their minimum distance off route.
_DETOUR_POINTS = 3
_OFF_ROUTE_M = 40.0

_SEGMENT_LENGTH_M = 100


def score_trips(snapped_points: DataFrame) -> DataFrame:
    """Return each trip's features, anomaly ``score`` and the anomaly type (``symptom``) behind it.

    ``snapped_points`` holds track points with their speed and position on the centre line. The
    score is the largest robust z-score of any feature, relative to the route's median; normal
    trips score below about 4.
    """
    features = (
        _compute_trip_features(snapped_points)
        .join(_find_detours(snapped_points), "trip_id", "left")
        .fillna(0.0, "detour_m")
    )
    quartiles = (
        percentile_approx(feature, [0.25, 0.5, 0.75], 1_000).alias(f"usual_{feature}")
        for feature, _, _ in _SYMPTOMS.values()
    )
    with_baselines = lookup_join(
        features, features.groupBy(*LINE_KEY).agg(*quartiles), LINE_KEY
    )

    def score_anomaly(anomaly_type: str) -> Column:
        feature, sign, min_spread = _SYMPTOMS[anomaly_type]
        baseline = col(f"usual_{feature}")
        spread = greatest((baseline[2] - baseline[0]) / _IQR_IN_SIGMAS, lit(min_spread))
        score = greatest(sign * (col(feature) - baseline[1]) / spread, lit(0.0))
        return struct(
            score.alias("score"), when(score > 0, anomaly_type).alias("symptom")
        )

    scored = with_baselines.withColumn(
        "worst", greatest(*map(score_anomaly, _SYMPTOMS))
    )
    return scored.select(*features.columns, "worst.*")


def _compute_trip_features(snapped_points: DataFrame) -> DataFrame:
    points = snapped_points.withColumn(
        "speed", when(has_plausible_speed(), col("speed"))
    )
    points = points.withColumn("stretch", floor(col("along_m") / _SEGMENT_LENGTH_M))
    segment_key = [*LINE_KEY, "stretch"]
    speed_profile = points.groupBy(*segment_key).agg(avg("speed").alias("usual_speed"))
    coverage = try_divide(F.max("along_m") - F.min("along_m"), F.max("length_m"))
    return (
        lookup_join(points, speed_profile, segment_key)
        .groupBy("trip_id", *LINE_KEY)
        .agg(
            count("*").alias("points"),
            avg(F.abs(col("speed") - col("usual_speed"))).alias("speed_gap_mph"),
            seconds_between(F.min("tstamp"), F.max("tstamp")).alias("duration_s"),
            avg((col("speed") == 0).cast("int")).alias("standing_share"),
            coverage.alias("covered_share"),
        )
    )


def _find_detours(snapped_points: DataFrame) -> DataFrame:
    """Return the largest median detour offset per trip, regardless of the detour's share of it.

    A single GPS outlier neither counts as a detour nor skews a detour's median.
    """
    is_off_route = col("offset_m") >= _OFF_ROUTE_M
    # Gaps and islands: consecutive off-route points share a running count of on-route points.
    run_id = sum_before((~is_off_route).cast("int"))
    points = snapped_points.select("trip_id", "tstamp", "offset_m")
    runs = (
        with_window_measures(points, ["trip_id"], ["tstamp"], hour_bucket(), run=run_id)
        .filter(is_off_route)
        .groupBy("trip_id", "run")
        .agg(
            count("*").alias("points"),
            percentile_approx("offset_m", 0.5).alias("offset_m"),
        )
    )
    detours = runs.filter(col("points") >= _DETOUR_POINTS)
    return detours.groupBy("trip_id").agg(F.max("offset_m").alias("detour_m"))
