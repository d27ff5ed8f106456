"""Event times and local calendar fields, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    make_dt_interval,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from fleetloom.settings import LOCAL_ZONE

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _day_start_seconds(day: Column) -> Column:
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY


def event_time(
    service_date: Column, elapsed_seconds: Column, zone: str = LOCAL_ZONE
) -> Column:
    """Return local midnight of the service date plus elapsed seconds, even across a DST change."""
    midnight = to_utc_timestamp(
        timestamp_seconds(_day_start_seconds(service_date)), zone
    )
    return timestamp_seconds(unix_seconds(midnight) + elapsed_seconds)


def wall_clock_time(service_date: Column, seconds: Column) -> Column:
    """Return the service date at 00:00 plus seconds as a ``timestamp_ntz``, ignoring DST."""
    return service_date.cast("timestamp_ntz") + make_dt_interval(secs=seconds)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, for ``seconds``-wide buckets counted from the epoch."""
    micros = unix_micros(timestamp)
    width = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, width), width)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def local_date(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date in the given time zone."""
    days = time_bucket(from_utc_timestamp(timestamp, zone), SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def local_hour(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the hour of day (0 to 23) in the given time zone."""
    hours = time_bucket(from_utc_timestamp(timestamp, zone), SECONDS_PER_HOUR)
    return pmod(hours, lit(24)).cast("int")


def day_type(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Classify the local date as ``Saturday``, ``Sunday`` or ``Weekday`` (also used for null)."""
    weekday = F.weekday(local_date(timestamp, zone))
    return (
        when(weekday == 5, "Saturday").when(weekday == 6, "Sunday").otherwise("Weekday")
    )
