"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom import schemas
from fleetloom.runtime import ensure_parallelism
from fleetloom.sources.files import stream_parquet

_DECODED_COLUMNS = {"seq": "bigint", "batch_id": "date"}
_STORED_COLUMNS = {"id": "bigint"}

INPUT_TABLES = {
    "feed_responses": schemas.FEED_RESPONSE,
    "stop_pages": schemas.STOP_PAGE,
    "topic_messages": schemas.MESSAGE,
    "breadcrumb_records": _DECODED_COLUMNS | schemas.RAW_BREADCRUMB,
    "stop_records": _DECODED_COLUMNS | schemas.RAW_STOP,
    "stored_breadcrumbs": _STORED_COLUMNS | schemas.BREADCRUMB,
    "stored_trips": _STORED_COLUMNS | schemas.TRIP,
    "stored_stops": _STORED_COLUMNS | schemas.STOP,
}

# An evenly distributed repartition key for each table that is expensive to parse.
_REPARTITION_KEYS = {
    "feed_responses": "response_id",
    "stop_pages": "page_id",
    "topic_messages": "msg_offset",
    "breadcrumb_records": "seq",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(schemas.to_ddl(INPUT_TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stored(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the given stored tables: any of ``breadcrumbs``, ``trips`` and ``stops``."""
    return [
        read_table(spark, data_dir, f"stored_{table_name}")
        for table_name in table_names
    ]


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw input table, repartitioning it if it is costly to parse and has too few splits."""
    df = read_table(spark, data_dir, table_name)
    return (
        ensure_parallelism(df, _REPARTITION_KEYS[table_name])
        if table_name in _REPARTITION_KEYS
        else df
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an input table, oldest file first."""
    # The file source requires a folder or a glob. The braces turn a single file path into a glob.
    glob_pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return stream_parquet(
        spark, glob_pattern, INPUT_TABLES[table_name], files_per_trigger
    )
