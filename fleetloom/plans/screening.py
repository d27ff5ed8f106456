"""Validation-only jobs that route each record to either a quarantine table or a clean table.

Unlike the loaded tables, the clean tables retain all fields and any duplicates that the
validation rules allow.
"""

from pyspark.sql import DataFrame

from fleetloom.plans import tables
from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.runtime import cached
from fleetloom.settings import DEFAULTS, Settings
from fleetloom.sources.warehouse import Warehouse, loads_in


def screen_breadcrumbs(
    raw_df: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> None:
    """Write rejected and valid readings to separate tables, overwriting the affected days."""
    checked = check_breadcrumbs(raw_df, settings)
    with cached(checked.readings) as readings_df:
        outputs = [
            (tables.BREADCRUMB_QUARANTINE, checked.quarantine()),
            (tables.CLEAN_READINGS, checked.clean()),
        ]
        warehouse.replace(loads_in(readings_df), outputs)


def screen_stops(
    raw_df: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> None:
    """Write rejected and valid stop records to separate tables, overwriting the affected days."""
    checked = check_stops(raw_df, settings)
    with cached(checked.records) as records_df:
        outputs = [
            (tables.STOP_QUARANTINE, checked.quarantine()),
            (tables.CLEAN_STOPS, checked.clean()),
        ]
        warehouse.replace(loads_in(records_df), outputs)
