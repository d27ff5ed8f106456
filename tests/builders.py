"""Builders for small test inputs. All breadcrumb and stop records are synthetic."""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from fleetloom.schemas import to_ddl
from fleetloom.sources.inputs import INPUT_TABLES

MONDAY = dt.date(2023, 11, 6)
TUESDAY = dt.date(2023, 11, 7)
NOON = dt.datetime(2023, 11, 6, 20, tzinfo=dt.timezone.utc)

VALID_READING = {
    "event_no_trip": "100000001",
    "event_no_stop": "100000002",
    "opd_date": "03-NOV-23",
    "vehicle_id": "12",
    "meters": "500",
    "act_time": "43200",
    "velocity": "9",
    "direction": "90",
    "radio_quality": "",
    "gps_longitude": "-119.25",
    "gps_latitude": "40.75",
    "gps_satellites": "12",
    "gps_hdop": "0.7",
    "schedule_deviation": "0",
}
VALID_STOP_RECORD = {
    "trip_id": "100000001",
    "route_num": "7",
    "direction": "0",
    "service_key": "W",
}


def table(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts using the named input table's schema."""
    return spark.createDataFrame(rows, to_ddl(INPUT_TABLES[table_name]))


def readings(spark: SparkSession, *overrides: dict, day: dt.date = MONDAY) -> DataFrame:
    """Create one reading per override dict, starting from valid defaults spaced five seconds apart."""
    rows = [
        {
            "seq": seq,
            "batch_id": day,
            **VALID_READING,
            "act_time": str(43_200 + 5 * seq),
            **override,
        }
        for seq, override in enumerate(overrides)
    ]
    return table(spark, "breadcrumb_records", rows)


def reports(spark: SparkSession, *overrides: dict, day: dt.date = MONDAY) -> DataFrame:
    """Create one stop record per override dict, starting from valid defaults."""
    rows = [
        {"seq": seq, "batch_id": day, **VALID_STOP_RECORD, **override}
        for seq, override in enumerate(overrides)
    ]
    return table(spark, "stop_records", rows)


def make_feed_body(*overrides: dict) -> str:
    """Build a GPS feed JSON body with one reading per override dict, starting from valid defaults."""
    records = (VALID_READING | override for override in overrides)
    return json.dumps(
        [{field.upper(): record[field] for field in record} for record in records]
    )


def make_stop_page(*trips: tuple) -> str:
    """Build an HTML stop report with a heading and a table for each (trip, route, direction, code)."""
    return "".join(
        f"<h3>Run {trip_id}</h3><table><tr><th>h</th></tr><tr>"
        + "".join(f"<td>{cell}</td>" for cell in ("a", "b", "c", *cells))
        + "</tr><tr><td>later stop</td></tr></table>"
        for trip_id, *cells in trips
    )
