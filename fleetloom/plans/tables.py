"""Warehouse tables written by batch jobs. Each also has ``batch_id`` and ``load_id`` columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetloom import schemas
from fleetloom.quality.casting import TEXT_FIELDS, TYPED_FIELDS
from fleetloom.sources.warehouse import TableSpec

BREADCRUMB = TableSpec(
    "BreadCrumb", schemas.BREADCRUMB, sorted_by=["trip_id", "tstamp"], arranged=True
)
TRIP = TableSpec("Trip", schemas.TRIP)
STOP = TableSpec("Stop", schemas.STOP)
LOADED_TABLES = (BREADCRUMB, TRIP, STOP)


def _build_quarantine_spec(name: str, raw_fields: schemas.Columns) -> TableSpec:
    lineage_columns = {"origin": "bigint", "seq": "bigint"}
    record_type = f"struct<{schemas.to_ddl(raw_fields)}>"
    return TableSpec(
        name,
        lineage_columns
        | {"trip_id": "bigint", "rule": "string", "record": record_type},
    )


# Records rejected by validation, with the rule they failed.
BREADCRUMB_QUARANTINE = _build_quarantine_spec(
    "breadcrumb_quarantine", schemas.RAW_BREADCRUMB
)
STOP_QUARANTINE = _build_quarantine_spec("stop_quarantine", schemas.RAW_STOP)

# One row per record that passed validation.
CLEAN_READINGS = TableSpec(
    "clean_readings",
    {"tstamp": "timestamp"}
    | {name: sql_type for name, (_, sql_type) in TYPED_FIELDS.items()}
    | dict.fromkeys(TEXT_FIELDS, "string"),
)
CLEAN_STOPS = TableSpec("clean_stops", schemas.STOP_RECORD)

_REPORT_SCHEMA = {"rule": "string", "checked": "bigint", "failed": "bigint"}
BREADCRUMB_REPORT = TableSpec("breadcrumb_report", _REPORT_SCHEMA)
STOP_REPORT = TableSpec("stop_report", _REPORT_SCHEMA)

# Input that could not be parsed into records.
FEED_FAULTS = TableSpec(
    "feed_faults",
    {
        "response_id": "bigint",
        "source_id": "bigint",
        "status": "int",
        "fault": "string",
    },
)
PAGE_FAULTS = TableSpec(
    "page_faults",
    {"page_id": "bigint", "trip_no": "int", "trip_id": "bigint", "fault": "string"},
)
DEAD_LETTERS = TableSpec("dead_letters", schemas.MESSAGE | {"reason": "string"})

# One row per saved feed file that was loaded; its path is the batch id.
FEED_FILES = TableSpec("feed_files", {"fault": "string"})

# JSON Lines tables partitioned by day.
FEED_ARCHIVE = TableSpec(
    "feed_archive",
    {
        "source_id": "bigint",
        "response_id": "bigint",
        "record_no": "int",
        "element": "string",
    },
    "json",
)
STOP_ARCHIVE = TableSpec(
    "stop_archive",
    {"page_id": "bigint", "trip_no": "int"} | schemas.STOP_RECORD,
    "json",
)
STOP_SNAPSHOT = TableSpec("stop_snapshot", schemas.STOP_RECORD, "json")


def build_rejects_spec(spec: TableSpec) -> TableSpec:
    """Build the table spec for rows a relational database cannot store, with a ``reason`` column."""
    return TableSpec(
        f"{spec.name.lower()}_database_rejects", spec.columns | {"reason": "string"}
    )


def union_loaded_tables(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Union the three loaded tables, tagged by ``table_name``. Missing columns are null."""
    union_df, *remaining_dfs = (
        read_table(spec).withColumn("table_name", lit(spec.name))
        for spec in LOADED_TABLES
    )
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    columns = dict.fromkeys(["trip_id", *BREADCRUMB.columns, *TRIP.columns])
    return union_df.select("table_name", "batch_id", *columns)
