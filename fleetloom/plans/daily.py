"""End-to-end pipelines that start from either decoded records or the raw fetched feeds."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetloom import schemas
from fleetloom.plans.archives import archive_feed, archive_stops
from fleetloom.plans.counts import count_daily_rows
from fleetloom.plans.loads import load_breadcrumbs, load_stops
from fleetloom.plans.trip_view import define_view
from fleetloom.runtime import cached, checkpoint_to_scratch, run_concurrently
from fleetloom.settings import DEFAULTS, Settings
from fleetloom.sources.feeds import (
    decode_elements,
    select_raw_readings,
    split_responses,
)
from fleetloom.sources.pages import extract_stops, is_stop_record
from fleetloom.sources.warehouse import Warehouse, loads_in


def load_both_feeds(
    raw_breadcrumbs: DataFrame,
    raw_stops: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load decoded records of both feeds and return the FIXED_TRIP view over the result."""
    run_concurrently(
        warehouse.spark,
        lambda: load_breadcrumbs(raw_breadcrumbs, warehouse, settings),
        lambda: load_stops(raw_stops, warehouse, settings),
    )
    return define_view(warehouse, profile=settings.profile)


def run_daily(
    responses: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    day: dt.date | None = None,
) -> DataFrame:
    """Archive and load the fetched data for one day or all days, and return daily row counts.

    Every step overwrites its day, so an interrupted run can safely be rerun.
    """
    if day is not None:
        responses, pages = (
            df.filter(col("batch_id") == day) for df in (responses, pages)
        )
    run_concurrently(
        warehouse.spark,
        lambda: _run_gps_feed(responses, warehouse, settings),
        lambda: _run_stop_report(pages, warehouse, settings),
    )
    define_view(warehouse, profile=settings.profile)
    fetch_days = responses.select("batch_id").union(pages.select("batch_id"))
    return count_daily_rows(warehouse, fetch_days)


def _run_gps_feed(
    responses: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    # Checkpoint instead of caching: Spark would not reuse the validation shuffle on cached input.
    elements = checkpoint_to_scratch(
        decode_elements(split_responses(responses)), "feed-elements"
    )
    raw_breadcrumbs = select_raw_readings(elements).withColumnRenamed(
        "response_id", "origin"
    )
    run_concurrently(
        warehouse.spark,
        lambda: archive_feed(elements, warehouse),
        lambda: load_breadcrumbs(
            raw_breadcrumbs, warehouse, settings, loads_in(elements)
        ),
    )


def _run_stop_report(
    pages: DataFrame, warehouse: Warehouse, settings: Settings
) -> None:
    with cached(extract_stops(pages)) as extracted:
        days = loads_in(extracted)
        raw_stops = extracted.filter(is_stop_record()).select(
            "batch_id",
            col("page_id").alias("origin"),
            col("trip_no").alias("seq"),
            *(col(name).cast("string") for name in schemas.RAW_STOP),
        )
        run_concurrently(
            warehouse.spark,
            lambda: archive_stops(extracted, warehouse),
            lambda: load_stops(raw_stops, warehouse, settings, days),
        )
