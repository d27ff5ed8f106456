"""Column names and SQL types of the data at each stage: fetched, published, decoded, loaded."""

from pyspark.sql import DataFrame, SparkSession

Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs)


# One row per fetch of the GPS feed or the stop report.
_FETCH_COLUMNS = {"batch_id": "date", "source_id": "bigint", "status": "int"}
FEED_RESPONSE = {"response_id": "bigint", **_FETCH_COLUMNS, "body": "string"}
STOP_PAGE = {"page_id": "bigint", **_FETCH_COLUMNS, "html": "string"}

# One row per message delivery. A redelivery duplicates the whole row.
MESSAGE = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]

# The fields of a decoded record, all strings before casting. Breadcrumb JSON keys are uppercase.
RAW_BREADCRUMB = dict.fromkeys(
    [
        "event_no_trip",
        "event_no_stop",
        "opd_date",
        "vehicle_id",
        "meters",
        "act_time",
        "velocity",
        "direction",
        "radio_quality",
        "gps_longitude",
        "gps_latitude",
        "gps_satellites",
        "gps_hdop",
        "schedule_deviation",
    ],
    "string",
)
RAW_STOP = dict.fromkeys(["trip_id", "route_num", "direction", "service_key"], "string")
BREADCRUMB_JSON_KEYS = [name.upper() for name in RAW_BREADCRUMB]
STOP_JSON_KEYS = list(RAW_STOP)

# The three target tables. `direction` is a compass heading in BreadCrumb, a placeholder in
# Trip, and outbound (0) or inbound (1) in Stop.
BREADCRUMB = {
    "tstamp": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "direction": "int",
    "speed": "double",
    "trip_id": "bigint",
}
TRIP = {
    "trip_id": "bigint",
    "route_id": "bigint",
    "vehicle_id": "bigint",
    "service_key": "string",
    "direction": "int",
}
STOP = {
    "trip_id": "bigint",
    "route_id": "bigint",
    "service_key": "string",
    "direction": "int",
}

# A typed stop record in JSON files and messages. The route column keeps its source field name.
STOP_RECORD = {
    "trip_id": "bigint",
    "route_num": "bigint",
    "direction": "int",
    "service_key": "string",
}
