"""Parsing of fetched stop reports: HTML pages with one heading and one table per trip."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetloom.functions.html import elements, text_of, strip_comments
from fleetloom.functions.json_text import to_object
from fleetloom.operators.barriers import parse_once
from fleetloom.schemas import STOP_RECORD
from fleetloom.sources.feeds import HTTP_OK
from fleetloom.sources.files import read_whole_files
from fleetloom.sources.text_files import parse_key_from_path, save_texts

# Zero-based indexes of the route, direction and service code cells in a table row.
RECORD_CELLS = (3, 4, 5)

_TRIP_ID_PATTERN = r"[0-9]{9}"
_BLANK_PATTERN = r"\A\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def save_pages(pages: DataFrame, folder: str) -> None:
    """Save each successfully fetched page verbatim to a new shared folder, named by page ID."""
    save_texts(pages.filter(_is_delivered()), "page_id", "html", folder, ".html")


def save_stop_records(extracted: DataFrame, folder: str) -> None:
    """Save each page's records, in document order, as a file containing one JSON array."""
    indexed_record = struct("trip_no", to_object(*STOP_RECORD).alias("json"))
    records = sort_array(collect_list(indexed_record))
    json_array = concat(lit("["), concat_ws(",\n", records["json"]), lit("]"))
    page_records = (
        extracted.filter(is_stop_record())
        .groupBy("page_id")
        .agg(json_array.alias("records"))
    )
    save_texts(page_records, "page_id", "records", folder, ".json")


def read_page_files(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """Read the HTML files under a folder as pages fetched on the given day.

    Saved pages keep their original ID. Any other file gets a hash of its path as its ID.
    """
    return read_whole_files(spark, folder).select(
        coalesce(parse_key_from_path("file", "page_id"), xxhash64("file")).alias(
            "page_id"
        ),
        lit(day).alias("batch_id"),
        lit(0).cast("bigint").alias("source_id"),
        lit(HTTP_OK).alias("status"),
        col("text").alias("html"),
    )


def extract_stops(
    pages: DataFrame, cells: tuple[int, int, int] = RECORD_CELLS
) -> DataFrame:
    """Extract one stop record per trip from the first data row of its table.

    ``fault`` is null for a valid record. No page is dropped: a page with no trips produces one
    row with a null ``trip_no``, and with ``fault`` set unless the page is simply blank.
    """
    route, direction, service_code = (text_of(get("cells", index)) for index in cells)
    trip_tables = parse_once(
        _pair_headings_with_tables(pages), "cells", _first_data_cells(col("table"))
    )
    raw_df = trip_tables.withColumns(
        {"route": route, "way": direction, "code": service_code}
    )
    typed_df = raw_df.withColumns(
        {
            "route_num": _parse_integer("route", "bigint"),
            "direction": _parse_integer("way", "int"),
            "service_key": when(col("code") == "", "nan").otherwise(col("code")),
        }
    )
    fault = (
        when(col("trip_no").isNull(), col("fault"))
        .when(col("trip_id").isNull(), "no_trip_id")
        .when(col("cells").isNull(), "no_data_row")
        .when(size("cells") <= max(cells), "short_row")
        .when(
            col("route_num").isNull() & ~col("route").rlike(_BLANK_PATTERN), "bad_route"
        )
        .when(
            col("direction").isNull() & ~col("way").rlike(_BLANK_PATTERN),
            "bad_direction",
        )
    )
    return typed_df.withColumn("fault", fault).drop(
        "table", "cells", "route", "way", "code"
    )


def is_stop_record() -> Column:
    """Return a predicate matching the valid records in the output of :func:`extract_stops`."""
    return col("fault").isNull() & col("trip_no").isNotNull()


def extract_all_rows(pages: DataFrame) -> DataFrame:
    """Extract the text ``cells`` of every data row in each trip's table; ``row_no`` is 1-based."""
    table_rows = posexplode(elements(col("table"), "tr")).alias("row_no", "row")
    exploded_df = _pair_headings_with_tables(pages).select(
        "page_id", "batch_id", "trip_no", table_rows, "trip_id"
    )
    cells = transform(elements(col("row"), "td", "th"), text_of)
    return exploded_df.filter(col("row_no") > 0).withColumn("cells", cells).drop("row")


def extract_reports(pages: DataFrame) -> DataFrame:
    """Extract each trip's table as ``data_rows``: the cell text of every row after the header."""
    table_rows = F.filter(elements(col("table"), "tr"), lambda _, row_no: row_no > 0)
    cells = transform(
        table_rows, lambda row: transform(elements(row, "td", "th"), text_of)
    )
    reports = parse_once(_pair_headings_with_tables(pages), "data_rows", cells)
    return reports.select("page_id", "trip_no", "trip_id", "data_rows")


def extraction_counts(
    pages: DataFrame, cells: tuple[int, int, int] = RECORD_CELLS
) -> DataFrame:
    """Count the elements of each successfully fetched page. A mismatch signals a layout change."""

    def has_required_cells(table: Column) -> Column:
        return array_size(_first_data_cells(table)) > max(cells)

    return _parse_headings_and_tables(pages.filter(_is_delivered())).select(
        "page_id",
        size("headings").alias("headings"),
        size("tables").alias("table_count"),
        size(array_compact(transform("headings", _extract_trip_id))).alias("trip_ids"),
        size(F.filter("tables", has_required_cells)).alias("readable_tables"),
        (size("headings") != size("tables")).alias("mismatch"),
    )


def _is_delivered() -> Column:
    return col("status").eqNullSafe(HTTP_OK) & col("html").isNotNull()


def _parse_headings_and_tables(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its ``headings`` and ``tables``; both are null for a failed fetch."""
    cleaned_df = pages.withColumn(
        "html", when(_is_delivered(), strip_comments(col("html")))
    )
    parsed_columns = {
        "headings": elements(col("html"), "h3"),
        "tables": elements(col("html"), "table"),
    }
    return cleaned_df.withColumns(parsed_columns).drop("html")


def _pair_headings_with_tables(pages: DataFrame) -> DataFrame:
    """Pair headings with tables by position. If their counts differ, flag the page instead."""
    counts_match = array_size("headings") == array_size("tables")
    fault = when(counts_match.isNull(), "failed_fetch").when(
        ~counts_match, "count_mismatch"
    )
    pairs = posexplode_outer(when(counts_match, arrays_zip("headings", "tables")))
    return (
        _parse_headings_and_tables(pages)
        .withColumn("fault", fault)
        .select("page_id", "batch_id", "fault", pairs.alias("trip_no", "pair"))
        .withColumns(
            {
                "trip_id": _extract_trip_id(col("pair.headings")),
                "table": col("pair.tables"),
            }
        )
        .drop("pair")
    )


def _extract_trip_id(heading: Column) -> Column:
    return regexp_extract(text_of(heading), _TRIP_ID_PATTERN, 0).try_cast("bigint")


def _first_data_cells(table: Column) -> Column:
    return elements(get(elements(table, "tr"), 1), "td", "th")


def _parse_integer(column: str, sql_type: str) -> Column:
    return when(col(column).rlike(_INTEGER_PATTERN), col(column).try_cast(sql_type))
