"""Load raw records into the warehouse. Shared by batch jobs and stream consumers."""

import datetime as dt
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from fleetloom.plans import tables
from fleetloom.quality.breadcrumbs import CheckedBreadcrumbs, check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.runtime import cached, checkpoint_to_scratch, run_concurrently
from fleetloom.settings import DEFAULTS, Settings
from fleetloom.sources.feeds import (
    decode_elements,
    is_first_row,
    select_raw_readings,
    read_feed_files,
)
from fleetloom.sources.warehouse import Outputs, Warehouse, loads_in


def reset_stop_table(warehouse: Warehouse) -> None:
    """Recreate the warehouse's Stop table, dropping any existing rows."""
    warehouse.table(tables.STOP).recreate()


def load_breadcrumbs(
    raw_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    days: Collection[str] = (),
) -> None:
    """Validate readings once and write BreadCrumb, Trip, the quarantine and the report.

    ``raw_df`` must contain complete batches, because they overwrite the existing data for their days.
    Any ``days`` are overwritten too, even if ``raw_df`` has no records for them. Records may have
    a ``load_id`` other than their batch date; each load is then validated separately.
    """
    with check_breadcrumbs(_pack_load_id(raw_df), settings).held() as checked:
        # Collecting the load ids triggers validation; plan the smaller outputs concurrently.
        steps = partial(loads_in, _unpack_load_id(checked.readings)), partial(
            _build_secondary_outputs, checked
        )
        load_ids, outputs = run_concurrently(warehouse.spark, *steps)
        breadcrumbs_df = _unpack_load_id(checked.breadcrumbs(in_ranges=True))
        warehouse.replace(
            load_ids.union(days), [(tables.BREADCRUMB, breadcrumbs_df), *outputs]
        )


def _pack_load_id(raw_df: DataFrame) -> DataFrame:
    """Nest any ``load_id`` in a ``batch_id`` struct, which validation propagates to all outputs."""
    if "load_id" not in raw_df.columns:
        return raw_df
    return raw_df.withColumn("batch_id", struct("batch_id", "load_id")).drop("load_id")


def _unpack_load_id(df: DataFrame) -> DataFrame:
    if not isinstance(df.schema["batch_id"].dataType, StructType):
        return df
    return df.select("batch_id.*", *(name for name in df.columns if name != "batch_id"))


def _build_secondary_outputs(checked: CheckedBreadcrumbs) -> Outputs:
    outputs = [
        (tables.TRIP, checked.trips()),
        (tables.BREADCRUMB_QUARANTINE, checked.quarantine()),
        (tables.BREADCRUMB_REPORT, checked.report()),
    ]
    return [(spec, _unpack_load_id(df)) for spec, df in outputs]


def load_stops(
    raw_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    days: Collection[str] = (),
) -> None:
    """Validate stop records and write Stop, the daily snapshot, the quarantine and the report.

    Days are overwritten as in :func:`load_breadcrumbs`.
    """
    checked = check_stops(_pack_load_id(raw_df), settings)
    with cached(checked.records) as records_df:
        outputs = [
            (tables.STOP, checked.stops()),
            (tables.STOP_SNAPSHOT, checked.clean()),
            (tables.STOP_QUARANTINE, checked.quarantine()),
            (tables.STOP_REPORT, checked.report()),
        ]
        load_ids = loads_in(_unpack_load_id(records_df)).union(days)
        warehouse.replace(
            load_ids, [(spec, _unpack_load_id(df)) for spec, df in outputs]
        )


def backfill(
    raw_df: DataFrame,
    warehouse: Warehouse,
    start_date: dt.date,
    end_date: dt.date,
    settings: Settings,
) -> None:
    """Reload readings for an inclusive date range with new settings. Other days are unchanged."""
    if start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} has no days")
    days = [
        str(start_date + dt.timedelta(offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    load_breadcrumbs(
        raw_df.filter(col("batch_id").between(start_date, end_date)),
        warehouse,
        settings,
        days,
    )


def load_feed_files(
    folder: str, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> None:
    """Load saved feed files without a broker. Each file is a batch, with its path as the batch id.

    Previously loaded files are skipped. Unreadable files are retried, as they may have been
    partially written. Processed files are recorded last, so after an interruption the next run
    reuses the same load id and overwrites any partial output.
    """
    feed_files_table = warehouse.table(tables.FEED_FILES)
    previous_load_ids = feed_files_table.loads()
    load_id = f"files-{len(previous_load_ids) + 1}"
    elements_df = read_feed_files(warehouse.spark, folder).withColumnRenamed(
        "file", "batch_id"
    )
    if previous_load_ids:
        loaded_files_df = feed_files_table.read().filter("fault IS NULL")
        elements_df = elements_df.join(loaded_files_df, "batch_id", "left_anti")
    decoded_df = checkpoint_to_scratch(
        decode_elements(elements_df).drop("element"), "feed-elements"
    )
    decoded_df = decoded_df.withColumn("load_id", lit(load_id))
    load_breadcrumbs(select_raw_readings(decoded_df), warehouse, settings, [load_id])
    feed_files_table.write(decoded_df.filter(is_first_row()))
