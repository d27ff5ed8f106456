"""Validation of stop reports.

Six rules reject records. They run per batch in order, each on the records that passed so far:

====================  ===================================================================
no_service_key        the service code is null, empty or ``nan``
direction             the direction is neither outbound (0) nor inbound (1)
unknown_service_key   the service code is not exactly W, S or U
no_trip               the trip ID is missing or malformed
route_conflict        the record's trip is reported on several routes
minority_service_key  the service code is not the batch's most frequent one
====================  ===================================================================
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from fleetloom import schemas
from fleetloom.functions.service import SERVICE_LABELS, is_service_code, service_label
from fleetloom.operators.barriers import shared
from fleetloom.operators.keyed import lookup_join, with_group_aggregates
from fleetloom.operators.sequence import counter_block
from fleetloom.quality.casting import cast_stops
from fleetloom.quality.rules import (
    first_failed_rule,
    build_funnel_rows,
    with_arrival_order,
)
from fleetloom.settings import DEFAULTS, RuleProfile, Settings

RULES = [
    "no_service_key",
    "direction",
    "unknown_service_key",
    "no_trip",
    "route_conflict",
    "minority_service_key",
]

_SERVICE_CODES = list(SERVICE_LABELS)
# Group-level results are joined back by trip and arrival block to avoid skewed join keys.
_TRIP_BLOCK_KEYS = ["trip_id", "batch_id", "block"]


def first_failed_record_rule() -> Column:
    """Return the name of the first row-level rule a typed record fails, or null if all pass."""
    service_code = col("service_key")
    return first_failed_rule(
        {
            "no_service_key": ~service_code.isin("", "nan"),
            "direction": col("direction").isin(0, 1),
            "unknown_service_key": is_service_code(service_code),
            "no_trip": col("trip_id").isNotNull(),
        }
    )


def check_stops(raw_df: DataFrame, settings: Settings = DEFAULTS) -> "CheckedStops":
    """Validate raw stop records with ``batch_id``, ``seq``, optional ``origin`` and four fields."""
    is_literal_profile = settings.profile == RuleProfile.LITERAL
    with_raw_record_df = with_arrival_order(raw_df).withColumn(
        "record", struct(*schemas.RAW_STOP)
    )
    records_df = cast_stops(with_raw_record_df).withColumn(
        "rule", first_failed_record_rule()
    )
    with_block_df = records_df.withColumn("block", counter_block(col("arrival")))
    block_stats_df = _with_route_conflicts(
        with_block_df.filter(col("rule").isNull()), is_literal_profile
    )
    code_count_aggs = {
        f"votes_{code}": (F.sum, expr(f"IF(conflict, 0, {code})"))
        for code in _SERVICE_CODES
    }
    block_stats_df = with_group_aggregates(
        block_stats_df, "batch_id", salt_by="trip_id", **code_count_aggs
    )
    group_results_df = block_stats_df.select(
        *_TRIP_BLOCK_KEYS,
        "conflict",
        _resolve_service_code(is_literal_profile).alias("batch_code"),
    )

    group_rules = {
        "route_conflict": ~col("conflict"),
        "minority_service_key": col("service_key") == col("batch_code"),
    }
    failed_rule = coalesce("rule", first_failed_rule(group_rules))
    checked_df = lookup_join(
        with_block_df, group_results_df, _TRIP_BLOCK_KEYS
    ).withColumn("rule", failed_rule)
    return CheckedStops(checked_df.select(*records_df.columns))


def _with_route_conflicts(valid_df: DataFrame, is_literal_profile: bool) -> DataFrame:
    """Count records per service code in each trip block, and flag trips with conflicting routes.

    In legacy loads, any conflict in a batch also rejects that batch's trips with no route at all.
    """
    block_stats_df = valid_df.groupBy(*_TRIP_BLOCK_KEYS).agg(
        F.min("route_num").alias("lowest"),
        F.max("route_num").alias("highest"),
        *(count_if(col("service_key") == code).alias(code) for code in _SERVICE_CODES),
    )
    trip_window = Window.partitionBy("trip_id", "batch_id")
    min_route = F.min("lowest").over(trip_window)
    max_route = F.max("highest").over(trip_window)
    route_flags = {
        "conflict": ~min_route.eqNullSafe(max_route),
        "routeless": min_route.isNull(),
    }
    block_stats_df = shared(block_stats_df.withColumns(route_flags))
    if not is_literal_profile:
        return block_stats_df
    any_conflict = (F.max, col("conflict"))
    block_stats_df = with_group_aggregates(
        block_stats_df, "batch_id", salt_by="trip_id", any_conflict=any_conflict
    )
    return block_stats_df.withColumn(
        "conflict", expr("conflict OR (any_conflict AND routeless)")
    )


def _resolve_service_code(is_literal_profile: bool) -> Column:
    """Return the batch's most frequent service code, taking the alphabetically last on a tie.

    Legacy loads take the alphabetically last code present, regardless of frequency.
    """

    def build_sort_key(code: str) -> Column:
        code_count = col(f"votes_{code}")
        return struct(
            (code_count > 0 if is_literal_profile else code_count).alias("rank"),
            lit(code).alias("code"),
        )

    return greatest(*map(build_sort_key, SERVICE_LABELS))["code"]


@dataclass(frozen=True)
class CheckedStops:
    """Validation result: every typed record with its first failed ``rule``, or null if valid.

    Cache ``records`` before computing several outputs.
    """

    records: DataFrame

    def clean(self) -> DataFrame:
        """Return valid records, including duplicates, with service codes mapped to labels."""
        valid_df = self.records.filter(col("rule").isNull())
        labelled_df = valid_df.withColumn(
            "service_key", service_label(col("service_key"))
        )
        return labelled_df.select("batch_id", "arrival", *schemas.STOP_RECORD)

    def stops(self) -> DataFrame:
        """Return Stop rows deduplicated per batch, each with its earliest ``arrival``."""
        stops_df = self.clean().withColumnRenamed("route_num", "route_id")
        return stops_df.groupBy("batch_id", *schemas.STOP).agg(
            F.min("arrival").alias("arrival")
        )

    def quarantine(self) -> DataFrame:
        """Return rejected records with their source position, first failed rule and raw fields."""
        rejected_df = self.records.filter(col("rule").isNotNull())
        return rejected_df.select(
            "batch_id", "origin", "seq", "trip_id", "rule", "record"
        )

    def report(self) -> DataFrame:
        """Count checked and failed records per batch and rule."""
        batch_stats_df = self.records.groupBy("batch_id").agg(
            count("*").alias("received"),
            *(count_if(col("rule") == rule).alias(rule) for rule in RULES),
        )
        return batch_stats_df.select(
            "batch_id", inline(array(*build_funnel_rows(col("received"), RULES)))
        )
