"""Content, timeliness and volume checks on decoded records before validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from fleetloom import schemas
from fleetloom.functions.parsing import is_missing, to_date, to_type
from fleetloom.operators.keyed import lookup_join
from fleetloom.quality.casting import TYPED_FIELDS, typed_field
from fleetloom.sources.warehouse import TableSpec

DAYS_PER_WEEK = 7

# HyperLogLog sketches with 2^15 buckets: at most 32 kB each, and a standard error of 0.6%.
_SKETCH_BITS = 15
_SKETCH_COLUMNS = ["trips", "vehicles", "positions"]
BATCH_SKETCHES = TableSpec(
    "batch_sketches", {"records": "bigint"} | dict.fromkeys(_SKETCH_COLUMNS, "binary")
)


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile missing and invalid values, range and length per batch and raw field in one pass."""
    field_types = dict(TYPED_FIELDS.values())
    typed = raw.withColumns(
        {f"typed_{field}": to_type(field, field_types[field]) for field in field_types}
    )

    def profile_field(field: str) -> Column:
        missing = is_missing(field)
        invalid_count = lit(0)
        numeric_value = lit(None).cast("double")
        if field in field_types:
            value = col(f"typed_{field}")
            missing = value.isNull() & missing
            invalid_count = count("*") - count(value) - count_if(missing)
            numeric_value = (
                numeric_value if field_types[field] == "date" else value.cast("double")
            )
        return struct(
            lit(field).alias("field"),
            count("*").alias("records"),
            count_if(missing).alias("missing"),
            invalid_count.cast("bigint").alias("junk"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length(field)).alias("max_length"),
        )

    profiles = array(*map(profile_field, schemas.RAW_BREADCRUMB)).alias("profiles")
    return (
        typed.groupBy("batch_id").agg(profiles).select("batch_id", inline("profiles"))
    )


def measure_lateness_and_replays(raw: DataFrame) -> DataFrame:
    """Measure arrival lag and count duplicate readings per batch and service date.

    Records are duplicates if all their raw fields are identical. They are compared by SHA-256
    digest to avoid shuffling the raw text.
    """
    lengths = (
        coalesce(octet_length(field), lit(-1)) for field in schemas.RAW_BREADCRUMB
    )
    digest = unhex(sha2(concat_ws(",", *lengths, *schemas.RAW_BREADCRUMB), 256))
    service_date = to_date("opd_date").alias("service_date")
    hashed = raw.select(digest.alias("digest"), service_date, "batch_id")
    # Aggregation leaves at most one row per digest and day, so the window partitions are small.
    first_batch = F.min("batch_id").over(Window.partitionBy("digest"))
    counts = hashed.groupBy(*hashed.columns).count()
    counts = counts.withColumn("is_first", col("batch_id") == first_batch)
    is_first = col("is_first")
    occurrences = col("count")
    return counts.groupBy("batch_id", "service_date").agg(
        datediff("batch_id", "service_date").alias("lag_days"),
        F.sum(occurrences).alias("records"),
        F.sum(when(is_first, 0).otherwise(occurrences)).alias("sent_before"),
        F.sum(when(is_first, occurrences - 1).otherwise(0)).alias("repeated_in_batch"),
        count_if(is_first).alias("new_records"),
    )


def check_volumes(raw_breadcrumbs: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Return daily record counts and week-over-week ratios, including days with no data."""
    arrivals = raw_breadcrumbs.selectExpr(
        "batch_id", "1 AS breadcrumbs", "0 AS stops"
    ).union(raw_stops.selectExpr("batch_id", "0", "1"))
    counts = arrivals.groupBy("batch_id").agg(
        F.sum("breadcrumbs").alias("breadcrumbs"), F.sum("stops").alias("stops")
    )
    date_range = sequence(F.min("batch_id"), F.max("batch_id")).alias("days")
    calendar = counts.agg(date_range).select(explode("days").alias("batch_id"))
    previous_week = counts.select(
        date_add("batch_id", DAYS_PER_WEEK).alias("batch_id"),
        col("breadcrumbs").alias("earlier_breadcrumbs"),
        col("stops").alias("earlier_stops"),
    )
    daily_counts = (
        calendar.join(counts, "batch_id", "left")
        .join(previous_week, "batch_id", "left")
        .fillna(0)
    )
    return daily_counts.select(
        *counts.columns,
        (least("breadcrumbs", "stops") == 0).alias("feed_missing"),
        try_divide("breadcrumbs", "earlier_breadcrumbs").alias("breadcrumb_ratio"),
        try_divide("stops", "earlier_stops").alias("stop_ratio"),
    )


def sketch_batches(raw: DataFrame) -> DataFrame:
    """Return each batch's row count and mergeable HLL sketches of trips, vehicles and positions."""
    required_fields = ["trip_id", "vehicle_id", "latitude", "longitude"]
    typed = raw.select("batch_id", *map(typed_field, required_fields))
    has_position = col("latitude").isNotNull() & col("longitude").isNotNull()
    position_hash = when(has_position, xxhash64("latitude", "longitude"))
    values = [col("trip_id"), col("vehicle_id"), position_hash]
    return typed.groupBy("batch_id").agg(
        count("*").alias("records"),
        *(
            hll_sketch_agg(v, _SKETCH_BITS).alias(name)
            for name, v in zip(_SKETCH_COLUMNS, values)
        ),
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per batch and trailing week using only the sketches."""
    day_offset = explode(sequence(lit(0), lit(DAYS_PER_WEEK - 1)))
    exploded = sketches.withColumn("age", day_offset)
    weekly_estimates = exploded.groupBy(
        date_add("batch_id", "age").alias("batch_id")
    ).agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
            for name in _SKETCH_COLUMNS
        )
    )
    daily_estimates = sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in _SKETCH_COLUMNS}
    )
    return lookup_join(daily_estimates, weekly_estimates, ["batch_id"])


def find_hot_trip_keys(raw: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return exact counts for trip ids with at least ``min_share`` of the readings that have an id.

    Rows are pre-aggregated by raw id, so each distinct string is cast only once.
    """
    raw_id_counts = raw.groupBy("event_no_trip").count()
    typed = raw_id_counts.select(typed_field("trip_id"), "count").dropna()
    counts = typed.groupBy("trip_id").agg(F.sum("count").alias("est_records"))
    with_total = counts.withColumn("total", typed.select(F.sum("count")).scalar())
    return with_total.filter(col("est_records") >= min_share * col("total"))
