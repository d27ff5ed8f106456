"""Ridership analytics based on the per-stop rows of the stop reports.

A *call* is one visit of a trip to a physical stop. Only each trip's latest report is used, so
refetched pages are not double-counted and the number of calls per trip is bounded by the page size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode_outer,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from fleetloom.functions.parsing import to_integer
from fleetloom.operators.barriers import isolate_codegen
from fleetloom.operators.keyed import latest_per_key
from fleetloom.sources.pages import RECORD_CELLS, extract_reports

# Maps each stop call column to its zero-based cell index in a data row and its SQL type.
CALL_CELLS = {
    "stop_id": (7, "bigint"),
    "arrival_s": (6, "int"),
    "boardings": (8, "int"),
    "alightings": (9, "int"),
}


def parse_stop_calls(pages: DataFrame) -> DataFrame:
    """Parse one row per stop call, with ``trip_id``, ``row_no``, ``route_id`` and typed fields."""
    reports = extract_reports(pages).filter(
        "trip_id IS NOT NULL AND size(data_rows) > 0"
    )
    rows = latest_per_key(reports, ["trip_id"], ["page_id", "trip_no"]).selectExpr(
        "trip_id",
        f"get(data_rows[0], {RECORD_CELLS[0]}) AS route",
        "posexplode(data_rows) AS (place, cells)",
    )
    typed_cols = (
        isolate_codegen(to_integer(f"get(cells, {index})", sql_type)).alias(name)
        for name, (index, sql_type) in CALL_CELLS.items()
    )
    calls = rows.select(
        "trip_id",
        (col("place") + 1).alias("row_no"),
        to_integer("route").alias("route_id"),
        *typed_cols,
    )
    return calls.filter("stop_id IS NOT NULL")


def stop_totals(calls: DataFrame) -> DataFrame:
    """Count calls, trips, boardings and alightings per route and physical stop."""
    return calls.groupBy("route_id", "stop_id").agg(
        count("*").alias("calls"),
        count_distinct("trip_id").alias("trips"),
        *(
            F.sum(_clean_passenger_count(name)).alias(name)
            for name in ("boardings", "alightings")
        ),
    )


def passenger_loads(calls: DataFrame) -> DataFrame:
    """Compute passenger load statistics, the peak-load stop and excess alightings per trip.

    Alightings are applied first and capped at the current load. The load is therefore the running
    balance plus the running maximum deficit, which two window aggregates compute without iteration.
    """
    trip_window = Window.partitionBy("trip_id").orderBy("row_no")
    balance = F.sum(
        _clean_passenger_count("boardings") - _clean_passenger_count("alightings")
    ).over(trip_window)
    max_deficit = F.max(
        greatest(_clean_passenger_count("boardings") - col("balance"), lit(0))
    ).over(trip_window)
    running_totals = calls.withColumn("balance", balance).withColumn(
        "excess", max_deficit
    )
    load = col("balance") + col("excess")
    return running_totals.groupBy("trip_id", "route_id").agg(
        count("*").alias("calls"),
        F.max(load).alias("peak_load"),
        min_by("stop_id", struct(-load, "row_no")).alias("peak_stop_id"),
        avg(load).alias("mean_load"),
        max_by(load, "row_no").alias("final_load"),
        F.max("excess").alias("excess_alightings"),
    )


def call_positions(
    calls: DataFrame, clean_readings: DataFrame, tolerance_s: int = 30
) -> DataFrame:
    """Left join each stop call to its trip's nearest reading within ``tolerance_s`` seconds.

    Ties prefer the earlier reading, then the latest arrival. Readings are deduplicated per trip
    and second, then joined on time buckets to bound the number of candidates per call.
    """
    reading_cols = ["vehicle_id", "tstamp", "latitude", "longitude"]
    dedup_keys = ["trip_id", "act_time"]

    def to_bucket(seconds: Column) -> Column:
        return floor(seconds / (2 * tolerance_s + 1))

    readings = latest_per_key(
        clean_readings.select(*dedup_keys, "arrival", *reading_cols),
        dedup_keys,
        ["arrival"],
    )
    readings = readings.withColumn("slot", to_bucket(col("act_time")))
    arrival_s = col("arrival_s").cast("bigint")
    candidate_buckets = explode_outer(
        sequence(to_bucket(arrival_s - tolerance_s), to_bucket(arrival_s + tolerance_s))
    )
    pairs = calls.withColumn("slot", candidate_buckets).join(
        readings, ["trip_id", "slot"], "left"
    )

    gap_s = col("act_time") - arrival_s
    candidate = struct(F.abs(gap_s).alias("apart"), gap_s.alias("gap_s"), *reading_cols)
    nearest = F.min(when(F.abs(gap_s) <= tolerance_s, candidate))
    matched_cols = [nearest[name].alias(name) for name in reading_cols]
    return pairs.groupBy(*calls.columns).agg(
        *matched_cols, nearest["gap_s"].cast("int").alias("gap_s")
    )


def _clean_passenger_count(count_col: str) -> Column:
    """Cast a passenger count to bigint, replacing null and negative values with 0."""
    return greatest(col(count_col).cast("bigint"), lit(0))
