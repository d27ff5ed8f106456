"""Validation of GPS readings.

Eight rules reject records. They run per batch in order, each on the records that passed so far:

=============  ==========================================================================
junk           a field cannot be parsed as its target type
no_position    latitude or longitude is missing
speed_heading  exactly one of speed and heading is missing
speed_limit    the speed is missing, or at or above the limit
repeat         the record duplicates an earlier one in all fields after casting
odometer       the record's trip has a missing or decreasing odometer reading
heading_range  the heading is not a valid compass direction
clock_time     the time of day is missing or negative
=============  ==========================================================================

Three audits flag trips without dropping them: ``few_satellites``, ``too_far``, ``many_vehicles``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from fleetloom import schemas
from fleetloom.functions.clock import day_type
from fleetloom.operators.keyed import lookup_join, aggregate_by_key_range
from fleetloom.operators.sequence import (
    counter_block,
    flag_non_monotonic,
    flag_duplicates,
)
from fleetloom.quality.casting import (
    TEXT_FIELDS,
    TYPED_FIELDS,
    cast_breadcrumbs,
    rebuild_raw_record,
    reading_timestamp,
)
from fleetloom.quality.rules import (
    first_failed_rule,
    build_funnel_rows,
    unpack_arrival,
    build_report_row,
    with_arrival_order,
)
from fleetloom.runtime import cached
from fleetloom.settings import DEFAULTS, RuleProfile, Settings

RULES = [
    "junk",
    "no_position",
    "speed_heading",
    "speed_limit",
    "repeat",
    "odometer",
    "heading_range",
    "clock_time",
]
AUDITS = ["few_satellites", "too_far", "many_vehicles"]

_DEDUP_COLUMNS = ["batch_id", *TYPED_FIELDS, *TEXT_FIELDS]


def check_breadcrumbs(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> "CheckedBreadcrumbs":
    """Validate raw readings with ``batch_id``, ``seq``, optional ``origin`` and 14 feed fields."""
    # Pack the fields into one struct, which shuffles and sorts can copy without unpacking.
    content = struct(*_DEDUP_COLUMNS).alias("content")
    typed_df = cast_breadcrumbs(with_arrival_order(raw_df), settings)
    records_df = typed_df.select(
        "arrival", "spelling", "junk", content, "trip_id", "batch_id"
    )
    # The duplicate and odometer rules both compare within a trip, so they share one shuffle.
    window_args = ["trip_id", "batch_id"], "arrival", counter_block(col("arrival"))
    # No rule is applied before that shuffle, so checks under different profiles can reuse it.
    failed_rule = _first_failed_record_rule(settings)
    is_valid = failed_rule.isNull()
    act_time = coalesce("content.act_time", lit(-1))
    duplicate_flags_df = flag_duplicates(
        records_df,
        *window_args,
        value="content",
        clock=act_time,
        among=is_valid,
        flag="repeated",
    )
    duplicate_failure = when(col("repeated"), "repeat")
    odometer_flags_df = flag_non_monotonic(
        duplicate_flags_df.withColumns(
            {
                "rule": coalesce(failed_rule, duplicate_failure),
                "meters": col("content.meters"),
            }
        ),
        *window_args,
        value="meters",
        among=col("rule").isNull(),
        flag="odometer_broken",
    )
    odometer_failure = when(
        col("odometer_broken") & col("trip_id").isNotNull(), "odometer"
    )
    checked_df = odometer_flags_df.withColumn(
        "rule", coalesce("rule", odometer_failure)
    )
    readings = checked_df.select("arrival", "spelling", "rule", "content.*")
    apply_range_rules = (
        _apply_literal_range_rules
        if settings.profile == RuleProfile.LITERAL
        else _apply_intended_range_rules
    )
    return CheckedBreadcrumbs(apply_range_rules(readings, settings), settings)


def _first_failed_record_rule(settings: Settings) -> Column:
    """Return the name of the first failed row-level rule, or null if all pass."""
    record = col("content")
    rules = {
        "junk": ~col("junk"),
        "no_position": record["latitude"].isNotNull() & record["longitude"].isNotNull(),
        "speed_heading": record["speed"].isNull() == record["direction"].isNull(),
        "speed_limit": record["speed"] < settings.speed_limit_mph,
    }
    if settings.profile == RuleProfile.LITERAL:
        del rules["no_position"], rules["speed_heading"]
    return first_failed_rule(rules)


def _apply_intended_range_rules(readings: DataFrame, settings: Settings) -> DataFrame:
    rules = {
        "heading_range": col("direction").between(0, settings.max_heading),
        "clock_time": col("act_time") >= 0,
    }
    return readings.withColumn("rule", coalesce("rule", first_failed_rule(rules)))


def _apply_literal_range_rules(readings: DataFrame, settings: Settings) -> DataFrame:
    """Apply the heading and time rules only to batches with a violation, as legacy loads did.

    Once triggered, the heading filter also rejects due north (0) and null headings. The batch
    statistics are one small row per batch, so they are broadcast to avoid shuffling the readings.
    """
    is_valid_heading = col("direction").between(1, settings.max_heading)
    is_valid = col("rule").isNull()
    is_out_of_range = is_valid & ~col("direction").between(0, settings.max_heading)
    batch_stats_df = readings.groupBy("batch_id").agg(
        F.min(~is_out_of_range.eqNullSafe(True)).alias("calm"),
        F.min(when(is_valid, col("act_time"))).alias("earliest"),
        F.min(when(is_valid & is_valid_heading, col("act_time"))).alias(
            "earliest_left"
        ),
    )
    joined_df = lookup_join(readings, broadcast(batch_stats_df), ["batch_id"])
    min_act_time = when(col("calm"), col("earliest")).otherwise(col("earliest_left"))
    rules = {
        "heading_range": col("calm") | is_valid_heading,
        "clock_time": (min_act_time >= 0) | (col("act_time") >= 0),
    }
    checked_df = joined_df.withColumn(
        "rule", coalesce("rule", first_failed_rule(rules))
    )
    return checked_df.select(*readings.columns)


def count_dropped_by_rule(rule: str) -> Column:
    """Return an aggregate that counts the readings whose first failed rule is ``rule``."""
    return count_if(col("rule") == rule)


@dataclass(frozen=True)
class CheckedBreadcrumbs:
    """Validation result from which all output tables of a load are derived.

    ``readings`` holds every typed record with its first failed ``rule``, or null if it is valid.
    """

    readings: DataFrame
    settings: Settings

    @contextmanager
    def held(self) -> Iterator["CheckedBreadcrumbs"]:
        """Cache the readings within the context, keeping raw text only for quarantined records."""
        is_rejected = col("rule").isNotNull()
        text_columns = {
            name: when(is_rejected, col(name)) for name in ("spelling", *TEXT_FIELDS)
        }
        with cached(self.readings.withColumns(text_columns)) as readings:
            yield replace(self, readings=readings)

    def clean(self) -> DataFrame:
        """Return the typed readings that pass all rules, with their event time ``tstamp``."""
        valid_df = self.readings.filter(col("rule").isNull()).drop("rule", "spelling")
        return valid_df.withColumn("tstamp", reading_timestamp(self.settings))

    def breadcrumbs(self, in_ranges: bool = False) -> DataFrame:
        """Return BreadCrumb rows deduplicated per batch, each with its earliest ``arrival``.

        On readings cached by :meth:`held`, set ``in_ranges`` to range-partition the result by
        batch, trip and time, ready for writing.
        """
        columns = ["batch_id", *schemas.BREADCRUMB]

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.groupBy(*columns).agg(F.min("arrival").alias("arrival"))

        if not in_ranges:
            return deduplicate(self.clean())
        range_keys = list(dict.fromkeys(["batch_id", "trip_id", "tstamp", *columns]))
        return aggregate_by_key_range(
            self.clean(), range_keys, ["arrival"], deduplicate
        )

    def trips(self) -> DataFrame:
        """Return Trip rows deduplicated per batch, each with its earliest ``arrival``.

        The GPS feed provides neither route nor trip direction, so both are placeholders.
        """
        trips_df = self.clean().withColumns(
            {
                "route_id": when(col("stop_event_id").isNotNull(), 0).cast("bigint"),
                "service_key": day_type("tstamp", self.settings.time_zone),
                "direction": when(col("direction").isNotNull(), 0),
            }
        )
        return trips_df.groupBy("batch_id", *schemas.TRIP).agg(
            F.min("arrival").alias("arrival")
        )

    def quarantine(self) -> DataFrame:
        """Return rejected records with their source position, first failed rule and raw fields."""
        rejected_df = self.readings.filter(col("rule").isNotNull())
        position_columns = unpack_arrival(rejected_df)
        return rejected_df.select(
            "batch_id",
            *position_columns,
            "trip_id",
            "rule",
            rebuild_raw_record().alias("record"),
        )

    def audits(self) -> DataFrame:
        """Return the trips in each batch that fail an audit, with their audit metrics."""
        vehicles = array_sort(collect_set(_value_if_audited("vehicle_id"))).alias(
            "vehicles"
        )
        return self._per_trip(vehicles).filter(greatest(*AUDITS))

    def report(self) -> DataFrame:
        """Count checked and failed records (trips, for audits) per batch and rule."""
        count_columns = ["received", *RULES]
        trip_stats_df = self._per_trip(
            count("*").alias("received"),
            *(count_dropped_by_rule(rule).alias(rule) for rule in RULES),
        )
        batch_stats_df = trip_stats_df.groupBy("batch_id").agg(
            *(F.sum(name).alias(name) for name in count_columns),
            *(count_if(name).alias(name) for name in AUDITS),
            count_if(col("records") > 0).alias("trips"),
        )
        report_rows = build_funnel_rows(col("received"), RULES)
        report_rows += [
            build_report_row(name, col("trips"), col(name)) for name in AUDITS
        ]
        return batch_stats_df.select("batch_id", inline(array(*report_rows)))

    def _per_trip(self, *extra_aggs: Column) -> DataFrame:
        meters = _value_if_audited("meters")
        vehicle_id = _value_if_audited("vehicle_id")
        trip_stats_df = self.readings.groupBy("batch_id", "trip_id").agg(
            count(_value_if_audited("arrival")).alias("records"),
            avg(_value_if_audited("satellites")).alias("mean_satellites"),
            try_subtract(F.max(meters), F.min(meters)).alias("odometer_span"),
            F.min(vehicle_id).eqNullSafe(F.max(vehicle_id)).alias("one_vehicle"),
            *extra_aggs,
        )
        audit_conditions = {
            "few_satellites": col("mean_satellites")
            > self.settings.min_mean_satellites,
            "too_far": col("odometer_span") <= self.settings.max_trip_meters,
            "many_vehicles": col("one_vehicle"),
        }
        has_records = col("records") > 0
        flags = {
            name: has_records & ~condition.eqNullSafe(True)
            for name, condition in audit_conditions.items()
        }
        return trip_stats_df.withColumns(flags).drop("one_vehicle")


def _value_if_audited(column: str) -> Column:
    """Return the column's value if the record has a trip ID and reaches the last rule, or null."""
    reaches_last_rule = col("rule").isNull() | (col("rule") == RULES[-1])
    return when(col("trip_id").isNotNull() & reaches_last_rule, col(column))
