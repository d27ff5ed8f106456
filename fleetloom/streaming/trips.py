"""Live trip details, streamed directly from the topics without waiting for a batch to close."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetloom import schemas
from fleetloom.analytics.points import latest_by_trip
from fleetloom.functions.service import service_label
from fleetloom.operators.keyed import latest_per_key, lookup_join
from fleetloom.quality.casting import cast_stops, typed_field
from fleetloom.quality.stops import first_failed_record_rule
from fleetloom.runtime import cached, ensure_parallelism
from fleetloom.sources.records import (
    BREADCRUMB_FEED,
    STOP_FEED,
    Feed,
    decode,
    payload_text,
)
from fleetloom.sources.versioned import VersionedTable, id_range_partition
from fleetloom.streaming.running import StreamJob, for_each_batch

_SEND_ORDER_COLUMNS = {
    "msg_time": "timestamp",
    "msg_partition": "int",
    "msg_offset": "bigint",
}


def _decode_feed_records(messages: DataFrame, feed: Feed) -> DataFrame:
    return decode(messages.filter(col("topic") == feed.topic), payload_text(), feed)


def _extract_valid_stop_reports(messages: DataFrame) -> DataFrame:
    """Return stop messages that pass record-level validation, as Stop rows with send order."""
    valid_df = cast_stops(_decode_feed_records(messages, STOP_FEED)).filter(
        first_failed_record_rule().isNull()
    )
    stop_columns = {
        "route_id": col("route_num"),
        "service_key": service_label(col("service_key")),
    }
    return valid_df.withColumns(stop_columns).select(
        *schemas.STOP, *_SEND_ORDER_COLUMNS
    )


def _extract_vehicle_observations(messages: DataFrame) -> DataFrame:
    """Extract the non-null (trip ID, vehicle ID) pairs from breadcrumb messages."""
    readings = _decode_feed_records(messages, BREADCRUMB_FEED)
    return readings.select(typed_field("trip_id"), typed_field("vehicle_id")).dropna()


def _join_observations_to_reports(
    observations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Join observations (non-null ``vehicle_id``) to reports (null ``vehicle_id``) by trip."""
    vehicles = observations.filter("vehicle_id IS NOT NULL").select(
        "trip_id", "vehicle_id"
    )
    return vehicles.join(
        reports.filter("vehicle_id IS NULL").select(*schemas.STOP), "trip_id"
    )


def match_trips(messages: DataFrame, folder: str) -> StreamJob:
    """Join the two topics, emitting a trip's vehicle and route as soon as both have arrived.

    The delay between the two sides is unbounded, so their distinct facts are buffered in a table
    rather than a state store. Each micro-batch reads only the affected trip ID ranges and appends
    its new facts and their matches; nothing is rewritten.
    """
    spark = messages.sparkSession
    partition_expr = id_range_partition("trip_id")
    facts_table = VersionedTable(spark, f"{folder}/facts", schemas.TRIP, partition_expr)
    matches_table = VersionedTable(
        spark, f"{folder}/matches", schemas.TRIP, partition_expr
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        observations = _extract_vehicle_observations(
            ensure_parallelism(batch_df, "msg_offset")
        )
        reports = _extract_valid_stop_reports(batch_df).select(*schemas.STOP)
        with cached(
            observations.unionByName(reports, allowMissingColumns=True).distinct()
        ) as incoming_facts:
            existing_facts = facts_table.read(facts_table.parts_of(incoming_facts))
            new_facts = lookup_join(
                incoming_facts, existing_facts, list(schemas.TRIP), "left_anti"
            )
            # Commit matches first, so the facts are still new if the job restarts between commits.
            if epoch > matches_table.notes().get("epoch", -1):
                new_matches = _join_observations_to_reports(
                    new_facts, existing_facts.unionByName(new_facts)
                ).union(_join_observations_to_reports(existing_facts, new_facts))
                matches_table.append(new_matches, epoch=epoch)
            facts_table.append(new_facts)

    return StreamJob(
        for_each_batch(messages, f"{folder}/checkpoint", write_batch),
        matches_table.read,
    )


def apply_stop_reports(
    messages: DataFrame, stored_stops: DataFrame, folder: str
) -> StreamJob:
    """Upsert each trip's most recently sent report into a copy of the Stop table.

    Send order is stored with each row, so an older report never overwrites a newer one.
    """
    spark = messages.sparkSession
    columns = schemas.STOP | _SEND_ORDER_COLUMNS
    table = VersionedTable(
        spark, f"{folder}/stops", columns, id_range_partition("trip_id")
    )
    if table.is_new():
        initial_stops = latest_by_trip(
            stored_stops, "route_id", "service_key", "direction"
        )
        table.commit(
            initial_stops.withColumns(
                {
                    name: lit(None).cast(dtype)
                    for name, dtype in _SEND_ORDER_COLUMNS.items()
                }
            )
        )

    def write_batch(batch_df: DataFrame, _epoch: int) -> None:
        table.merge(
            batch_df,
            lambda df: latest_per_key(df, ["trip_id"], list(_SEND_ORDER_COLUMNS)),
        )

    def read_current_stops() -> DataFrame:
        return table.read().select(*schemas.STOP, col("msg_time").alias("updated_at"))

    writer = for_each_batch(
        _extract_valid_stop_reports(messages), f"{folder}/checkpoint", write_batch
    )
    return StreamJob(writer, read_current_stops)
