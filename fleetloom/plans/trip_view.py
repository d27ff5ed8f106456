"""FIXED_TRIP: trips enriched with the route, service type and direction from their stop reports.

The GPS feed only identifies a trip's vehicle. The view inner-joins Trip to Stop on the trip id, so
unmatched trips are dropped and duplicate join keys on either side fan out. ``trip_route_id`` is
Trip's placeholder route, which legacy reports show instead of the real one. The literal profile's
view does the same, and also includes the remaining Trip columns for reconciliation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetloom.functions.service import SERVICE_LABELS, is_service_type
from fleetloom.operators.keyed import (
    deduplicate_non_null_keys,
    latest_per_key,
    lookup_join,
)
from fleetloom.plans import tables
from fleetloom.plans.history import STOPS, TRIPS
from fleetloom.settings import RuleProfile
from fleetloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEW_NAME = "FIXED_TRIP"

_VIEW_COLUMNS = {
    RuleProfile.INTENDED: """trip_id, stop.route_id, trip.vehicle_id, stop.service_key, stop.direction,
        trip.route_id AS trip_route_id""",
    RuleProfile.LITERAL: """trip_id, trip.route_id, trip.vehicle_id, stop.service_key, stop.direction,
        trip.batch_id, trip.service_key AS trip_service_key, trip.direction AS trip_direction""",
}
_VIEW_QUERY = """
    SELECT {columns}
    FROM {trips} AS trip JOIN {stops} AS stop USING (trip_id)
    WHERE IF(stop.service_key NOT IN ({labels}), {on_unknown_label}, true)
"""


class UnknownServiceLabel(ValueError):
    """Raised when a Stop row's service label is not a known service type."""


def _build_view_query(
    trips_table: str,
    stops_table: str,
    strict: bool,
    columns: str = _VIEW_COLUMNS[RuleProfile.INTENDED],
) -> str:
    raise_error_sql = "raise_error(concat('Unknown service label: ', stop.service_key))"
    return _VIEW_QUERY.format(
        columns=columns,
        trips=trips_table,
        stops=stops_table,
        labels=", ".join(f"'{label}'" for label in SERVICE_LABELS.values()),
        on_unknown_label=raise_error_sql if strict else "false",
    )


def define_view(
    warehouse: Warehouse,
    strict: bool = False,
    profile: RuleProfile = RuleProfile.INTENDED,
) -> DataFrame:
    """Define FIXED_TRIP in the warehouse's database and return its rows.

    The view filters out stop rows with an unknown label; if ``strict``, reading one raises an error.
    """
    view_name = warehouse.qualified(VIEW_NAME)
    trips_table = warehouse.table(tables.TRIP).name
    stops_table = warehouse.table(tables.STOP).name
    columns = _VIEW_COLUMNS[profile]
    if "id" in warehouse.spark.table(trips_table).columns:
        columns += ", trip.id AS trip_row_id, stop.id AS stop_row_id"
    query = _build_view_query(trips_table, stops_table, strict, columns)
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return warehouse.spark.table(view_name)


def define_view_on_files(
    spark: SparkSession, trips_path: str, stops_path: str, strict: bool = False
) -> DataFrame:
    """Define FIXED_TRIP as a temporary view over two Parquet tables and return its rows.

    The directories are listed each time the view is queried, so it reflects later loads.
    """
    trips_table, stops_table = (
        f"parquet.`{path.replace('`', '``')}`" for path in (trips_path, stops_path)
    )
    report_unknown_labels(spark.table(stops_table), strict)
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {VIEW_NAME} AS {_build_view_query(trips_table, stops_table, strict)}"
    )
    return spark.table(VIEW_NAME)


def report_unknown_labels(stops_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return stop rows with an unknown service label and log their count, or raise if ``strict``."""
    invalid_df = stops_df.filter(~is_service_type(col("service_key")))
    count, example_label = invalid_df.agg(F.count("*"), F.min("service_key")).first()
    if count:
        message = f"{count} stop rows have an unknown service label, such as {example_label!r}"
        if strict:
            raise UnknownServiceLabel(message)
        log.warning(message)
    return invalid_df


def build_deduplicated_fixed_trips(
    trips_df: DataFrame, stops_df: DataFrame
) -> DataFrame:
    """Build FIXED_TRIP from the highest-id row per key in each table, so reloads do not fan out.

    A trip whose latest stop row has an unknown label is dropped, with no fallback to an older row.
    """
    has_trip_id = col("trip_id").isNotNull()
    latest_trips_df = deduplicate_non_null_keys(
        trips_df.filter(has_trip_id), TRIPS.key, ["id"]
    ).select(col("id").alias("trip_row_id"), "trip_id", "vehicle_id")
    latest_stops_df = latest_per_key(stops_df.filter(has_trip_id), STOPS.key, ["id"])
    valid_stops_df = latest_stops_df.filter(is_service_type(col("service_key")))
    return lookup_join(latest_trips_df, valid_stops_df, ["trip_id"], "inner").select(
        "trip_row_id", *TRIPS.columns
    )
