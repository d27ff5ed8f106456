"""Cast the string fields of decoded records to typed columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    nullif,
    struct,
    when,
)

from fleetloom.functions.clock import event_time
from fleetloom.functions.parsing import is_malformed, to_double, to_type, to_integer
from fleetloom.operators.barriers import isolate_codegen
from fleetloom.schemas import RAW_BREADCRUMB
from fleetloom.settings import DEFAULTS, MPH_PER_METRE_PER_SECOND, Settings

# Maps each typed column of a reading to its raw source field and SQL type.
TYPED_FIELDS = {
    "trip_id": ("event_no_trip", "bigint"),
    "stop_event_id": ("event_no_stop", "bigint"),
    "service_date": ("opd_date", "date"),
    "vehicle_id": ("vehicle_id", "bigint"),
    "meters": ("meters", "bigint"),
    "act_time": ("act_time", "int"),
    "speed": ("velocity", "double"),
    "direction": ("direction", "int"),
    "latitude": ("gps_latitude", "double"),
    "longitude": ("gps_longitude", "double"),
    "satellites": ("gps_satellites", "int"),
}
TEXT_FIELDS = ["radio_quality", "gps_hdop", "schedule_deviation"]


def typed_field(name: str, settings: Settings = DEFAULTS) -> Column:
    """Return one typed column of a raw reading, or null if the field is missing or malformed.

    ``speed`` is in miles per hour. A trip's first reading has an empty velocity, which means 0.
    """
    return _cast_field(name, settings).alias(name)


def cast_fields(names: Iterable[str], settings: Settings = DEFAULTS) -> list[Column]:
    """Cast several fields for one projection, splitting generated code too large to compile."""
    casts = {name: _cast_field(name, settings) for name in names}
    return [
        (
            isolate_codegen(expr) if TYPED_FIELDS[name][1].endswith("int") else expr
        ).alias(name)
        for name, expr in casts.items()
    ]


def _cast_field(name: str, settings: Settings) -> Column:
    field, sql_type = TYPED_FIELDS[name]
    if name == "speed":
        return to_double(f"IF({field} = '', '0', {field})") * MPH_PER_METRE_PER_SECOND
    return to_type(field, sql_type, settings.date_format)


def cast_breadcrumbs(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Replace the raw fields by typed ones. Text fields and other columns stay; no row is dropped.

    ``junk`` tells whether any field is unreadable, and ``junk_fields`` names those raw fields in
    alphabetical order. ``spelling`` holds just those raw fields that their typed values do not
    give back, which lets :func:`raw_record` restore all of them without carrying their text. It is
    null for a record that has no such field, since even a struct of nulls takes room in every sort.
    """
    raw_to_typed = {field: name for name, (field, _) in TYPED_FIELDS.items()}
    passthrough_columns = [
        column for column in raw_df.columns if column not in raw_to_typed
    ]
    typed_df = raw_df.select(
        *passthrough_columns,
        *(F.expr(f"{field} AS raw_{field}") for field in raw_to_typed),
        *cast_fields(TYPED_FIELDS, settings),
    )
    malformed_flags = {
        field: is_malformed(f"raw_{field}", name)
        for field, name in sorted(raw_to_typed.items())
    }
    malformed_fields = array_compact(
        array(*(when(flag, field) for field, flag in malformed_flags.items()))
    )
    noncanonical_values = (
        nullif(col(f"raw_{field}"), _canonical_raw_text(name)).alias(field)
        for field, name in raw_to_typed.items()
    )
    all_null_struct = F.expr(
        f"struct({', '.join(f'string(NULL) AS {field}' for field in raw_to_typed)})"
    )
    return typed_df.select(
        *passthrough_columns,
        *TYPED_FIELDS,
        greatest(*malformed_flags.values()).alias("junk"),
        malformed_fields.alias("junk_fields"),
        nullif(struct(*noncanonical_values), all_null_struct).alias("spelling"),
    )


def rebuild_raw_record() -> Column:
    """Rebuild a typed reading's 14 raw fields as a struct, exactly as they were received."""
    raw_values = {
        field: coalesce(f"spelling.{field}", _canonical_raw_text(name))
        for name, (field, _) in TYPED_FIELDS.items()
    }
    return struct(
        *(raw_values.get(field, col(field)).alias(field) for field in RAW_BREADCRUMB)
    )


def _canonical_raw_text(name: str) -> Column:
    """Format a typed column as the feed's canonical string for its source field."""
    if name == "service_date":
        return F.expr("upper(date_format(service_date, 'dd-MMM-yy'))")
    if name == "speed":
        return F.expr(
            f"string(try_cast(speed / {MPH_PER_METRE_PER_SECOND}D + 0.5D AS int))"
        )
    return F.expr(f"string({name})")


def reading_timestamp(settings: Settings = DEFAULTS) -> Column:
    """Return the event timestamp of a typed reading."""
    return event_time(col("service_date"), col("act_time"), settings.time_zone)


def cast_stops(raw_df: DataFrame) -> DataFrame:
    """Cast the three numeric fields of raw stop records; missing or malformed ones become null."""
    return raw_df.withColumns(
        {
            "trip_id": to_integer("trip_id"),
            "route_num": to_integer("route_num"),
            "direction": to_integer("direction", "int"),
        }
    )
