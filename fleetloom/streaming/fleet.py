"""Live views of the fleet, from a stream of raw readings with ``seq`` and ``batch_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, timestamp_seconds, window

from fleetloom import schemas
from fleetloom.analytics.points import has_plausible_speed
from fleetloom.functions.clock import time_bucket
from fleetloom.operators.barriers import shared
from fleetloom.operators.keyed import latest_per_key, lookup_join
from fleetloom.operators.sequence import counter_block, with_window_measures, previous
from fleetloom.quality.casting import cast_stops, reading_timestamp, cast_fields
from fleetloom.runtime import ensure_parallelism, checkpoint_to_scratch
from fleetloom.sources.versioned import VersionedTable, day_partition, hash_partition
from fleetloom.sources.warehouse import TableSpec, Warehouse, loads_in
from fleetloom.streaming.running import StreamJob, add_once, for_each_batch
from fleetloom.streaming.slices import TripSlices

ODOMETER_READINGS = TableSpec(
    "odometer_readings",
    dict.fromkeys(["trip_id", "seq", "meters"], "bigint"),
    subpartitions={"epoch": "bigint"},
)
_ALERT_SCHEMA = {"batch_id": "date"} | dict.fromkeys(
    ["trip_id", "seq", "meters", "previous_meters", "falls", "epoch"], "bigint"
)
_PANE_SCHEMA = {
    "route_id": "bigint",
    "pane_start": "timestamp",
    "readings": "bigint",
    "speed_sum": "double",
    "max_speed": "double",
}


def _cast_readings(raw_readings: DataFrame, *fields: str) -> DataFrame:
    return shared(raw_readings.select("seq", "batch_id", *cast_fields(fields)))


def _cast_with_event_time(raw_readings: DataFrame, *fields: str) -> DataFrame:
    typed_df = _cast_readings(raw_readings, "service_date", "act_time", *fields)
    valid_df = typed_df.filter("service_date IS NOT NULL AND act_time >= 0")
    return valid_df.withColumn("tstamp", reading_timestamp())


def track_last_positions(raw_readings: DataFrame, folder: str) -> StreamJob:
    """Track each vehicle's latest reading that has a position. State is one row per vehicle."""
    readings = _cast_with_event_time(
        raw_readings,
        "vehicle_id",
        "latitude",
        "longitude",
        "direction",
        "speed",
        "trip_id",
    )
    valid_df = readings.dropna(subset=["vehicle_id", "latitude", "longitude"])

    def get_latest_per_vehicle(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["vehicle_id"], ["tstamp", "seq"])

    columns = {"vehicle_id": "bigint", **schemas.BREADCRUMB, "seq": "bigint"}
    table = VersionedTable(
        raw_readings.sparkSession,
        f"{folder}/fleet",
        columns,
        hash_partition("vehicle_id"),
    )

    def write_batch(batch_df: DataFrame, _epoch: int) -> None:
        table.merge(batch_df, get_latest_per_vehicle)

    writer = for_each_batch(
        get_latest_per_vehicle(valid_df.select(*columns)),
        f"{folder}/checkpoint",
        write_batch,
    )
    return StreamJob(writer.outputMode("update"), lambda: table.read().drop("seq"))


def track_route_speeds(
    raw_readings: DataFrame,
    raw_stops: DataFrame,
    folder: str,
    slide_s: int = 300,
    panes_per_window: int = 3,
) -> StreamJob:
    """Track route speeds over sliding event-time windows (default: 15 minutes, sliding every 5).

    Partial aggregates are stored per pane (one slide interval) and combined into windows on
    read. A late reading always updates its pane, regardless of the delay.
    """
    reports = (
        cast_stops(raw_stops)
        .selectExpr("trip_id", "seq", "route_num AS route_id")
        .dropna()
    )
    routes = checkpoint_to_scratch(
        latest_per_key(reports, ["trip_id"], ["seq"]).drop("seq"), "routes"
    )
    table = VersionedTable(
        raw_readings.sparkSession,
        f"{folder}/panes",
        _PANE_SCHEMA,
        day_partition("pane_start"),
    )

    def aggregate_speeds(df: DataFrame, *keys: str) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("readings", "speed_sum"))
        return df.groupBy(*keys).agg(*sums, F.max("max_speed").alias("max_speed"))

    def aggregate_route_panes(df: DataFrame) -> DataFrame:
        return aggregate_speeds(df, "route_id", "pane_start")

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        readings = _cast_with_event_time(
            ensure_parallelism(batch_df, "seq"), "trip_id", "speed"
        ).filter(has_plausible_speed())
        reading_stats = readings.select(
            "trip_id",
            timestamp_seconds(time_bucket("tstamp", slide_s) * slide_s).alias(
                "pane_start"
            ),
            lit(1).alias("readings"),
            col("speed").alias("speed_sum"),
            col("speed").alias("max_speed"),
        )
        enriched_df = lookup_join(
            aggregate_speeds(reading_stats, "trip_id", "pane_start"),
            routes,
            ["trip_id"],
            "inner",
        )
        add_once(table, enriched_df, aggregate_route_panes, epoch)

    def read_windows() -> DataFrame:
        duration = f"{slide_s * panes_per_window} seconds"
        slide = f"{slide_s} seconds"
        panes = table.read().withColumn(
            "period_start", window("pane_start", duration, slide).start
        )
        mean_speed = (col("speed_sum") / col("readings")).alias("mean_speed")
        group_keys = ["route_id", "period_start"]
        return aggregate_speeds(panes, *group_keys).select(
            *group_keys, "readings", mean_speed, "max_speed"
        )

    return StreamJob(
        for_each_batch(raw_readings, f"{folder}/checkpoint", write_batch), read_windows
    )


def alert_on_odometers(raw_readings: DataFrame, folder: str) -> StreamJob:
    """Maintain one alert per batch and trip whose odometer reading has decreased.

    A late reading can fall between any two others, so readings are stored in a table, and the
    trips affected by a micro-batch are re-evaluated from their slices of that table.
    """
    trip_keys = ["batch_id", "trip_id"]
    warehouse = Warehouse(raw_readings.sparkSession, folder)
    readings_table = warehouse.table(ODOMETER_READINGS)
    slices = TripSlices(warehouse)
    alerts_table = VersionedTable(
        raw_readings.sparkSession, f"{folder}/alerts", _ALERT_SCHEMA, col("batch_id")
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        readings = (
            _cast_readings(batch_df, "trip_id", "meters")
            .dropna()
            .withColumn("epoch", lit(epoch))
        )
        written_loads = readings_table.write(
            slices.place(readings, loads_in(batch_df), epoch)
        )
        slices.remember(readings_table.stored(written_loads), epoch)
        stored_readings = readings_table.read("date", written_loads)
        affected_trips = (
            stored_readings.filter(col("epoch") == epoch).select(*trip_keys).distinct()
        )
        decreases = _find_first_odometer_decreases(
            lookup_join(stored_readings, affected_trips, trip_keys, "left_semi"),
            trip_keys,
        )
        alert_updates = decreases.withColumn("epoch", lit(epoch).cast("bigint"))
        alerts_table.merge(
            alert_updates, lambda df: latest_per_key(df, trip_keys, ["epoch"])
        )

    writer = for_each_batch(raw_readings, f"{folder}/checkpoint", write_batch)
    return StreamJob(writer, lambda: alerts_table.read().drop("epoch"))


def _find_first_odometer_decreases(
    readings: DataFrame, trip_keys: list[str]
) -> DataFrame:
    block = counter_block(col("seq"))
    lagged_df = with_window_measures(
        readings, trip_keys, ["seq"], block, previous_meters=previous("meters")
    )
    decreases = lagged_df.filter("meters < previous_meters").groupBy(*trip_keys)
    first_values = (
        min_by(name, "seq").alias(name) for name in ("seq", "meters", "previous_meters")
    )
    return decreases.agg(*first_values, count("*").alias("falls"))
