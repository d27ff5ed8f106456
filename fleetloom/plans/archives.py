"""Daily JSON archives of both raw feeds, with unusable input quarantined."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetloom.operators.keyed import lookup_join
from fleetloom.plans import tables
from fleetloom.sources.feeds import is_first_row
from fleetloom.sources.pages import is_stop_record
from fleetloom.sources.warehouse import Table, Warehouse, loads_in

_ARCHIVE_KEYS = ["batch_id", "source_id"]


def archive_feed(elements: DataFrame, warehouse: Warehouse) -> None:
    """Archive split responses, keeping the latest usable one for each day and source.

    Existing entries that these responses do not replace are preserved. An empty array is stored
    as a row without an element. ``elements`` is read several times, so it is worth caching.
    """
    days = loads_in(elements)
    usable = elements.filter("fault IS NULL")
    unusable = elements.filter("fault IS NOT NULL")
    archive_rows = _union_existing_responses(
        usable, warehouse.table(tables.FEED_ARCHIVE), days
    )
    faults = _union_existing_responses(
        unusable, warehouse.table(tables.FEED_FAULTS), days
    )
    latest_ids = archive_rows.groupBy(*_ARCHIVE_KEYS).agg(
        F.max("response_id").alias("response_id")
    )
    latest_rows = lookup_join(
        archive_rows, latest_ids.select("response_id"), ["response_id"], "left_semi"
    )
    warehouse.replace(
        days, [(tables.FEED_ARCHIVE, latest_rows), (tables.FEED_FAULTS, faults)]
    )


def latest_usable_responses(elements: DataFrame) -> DataFrame:
    """Return the latest usable ``response_id`` per day and source, and how many it ``replaced``."""
    usable = elements.filter(col("fault").isNull() & is_first_row())
    return usable.groupBy(*_ARCHIVE_KEYS).agg(
        F.max("response_id").alias("response_id"), (count("*") - 1).alias("replaced")
    )


def _union_existing_responses(
    df: DataFrame, table: Table, days: Collection[str]
) -> DataFrame:
    """Union ``df`` with the table's rows for ``days`` whose ``response_id`` is not in ``df``."""
    if table.loads().isdisjoint(days):
        return df
    incoming_ids = df.select("response_id").distinct()
    existing = lookup_join(
        table.read("date", days), incoming_ids, ["response_id"], "left_anti"
    )
    return existing.unionByName(df.select(*existing.columns))


def archive_stops(extracted: DataFrame, warehouse: Warehouse) -> None:
    """Archive extracted stop records and quarantine faults, overwriting the days the pages cover.

    ``extracted`` is read several times, so it is worth caching.
    """
    outputs = [
        (tables.STOP_ARCHIVE, extracted.filter(is_stop_record())),
        (tables.PAGE_FAULTS, extracted.filter(col("fault").isNotNull())),
    ]
    warehouse.replace(loads_in(extracted), outputs)
