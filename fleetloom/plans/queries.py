"""Batch job entry points that run against a data directory.

Each job writes to a new directory in shared scratch space, then reads back and returns its output.
"""

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit

from fleetloom import schemas
from fleetloom.operators.keyed import lookup_join
from fleetloom.plans import (
    archives,
    bursts,
    counts,
    daily,
    history,
    loads,
    publishing,
    screening,
    tables,
    trip_view,
)
from fleetloom.plans.numbered import NumberedWarehouse
from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.runtime import cached, scratch_path, checkpoint_to_scratch
from fleetloom.settings import DEFAULTS, STOP_TOPIC, RuleProfile, Settings
from fleetloom.sources import feeds, pages, records
from fleetloom.sources.brokers import FolderBroker
from fleetloom.sources.inputs import read_for_parsing, read_stored, read_table
from fleetloom.sources.text_files import parse_key_from_path
from fleetloom.sources.warehouse import TableSpec, Warehouse

LITERAL = replace(DEFAULTS, profile=RuleProfile.LITERAL)


def _build_breadcrumb_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    raw_df = read_for_parsing(spark, data_dir, "breadcrumb_records")
    loads.load_breadcrumbs(raw_df, warehouse, settings)
    return warehouse


def _build_stop_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    loads.reset_stop_table(warehouse)
    loads.load_stops(read_table(spark, data_dir, "stop_records"), warehouse, settings)
    return warehouse


def _load_both_feeds(
    warehouse: Warehouse, data_dir: str, settings: Settings
) -> DataFrame:
    breadcrumbs_df = read_for_parsing(warehouse.spark, data_dir, "breadcrumb_records")
    stops_df = read_table(warehouse.spark, data_dir, "stop_records")
    return daily.load_both_feeds(breadcrumbs_df, stops_df, warehouse, settings)


def _write_and_read_back(
    spec: TableSpec, df: DataFrame, batch_type: str = "date"
) -> DataFrame:
    table = Warehouse.scratch(df.sparkSession).table(spec)
    table.write(df)
    return table.read(batch_type)


def breadcrumb_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and load raw GPS readings; return the BreadCrumb table."""
    return (
        _build_breadcrumb_warehouse(spark, data_dir, DEFAULTS)
        .table(tables.BREADCRUMB)
        .read("date")
    )


def breadcrumb_literal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the BreadCrumb table with the literal rule profile, for migration reconciliation."""
    return (
        _build_breadcrumb_warehouse(spark, data_dir, LITERAL)
        .table(tables.BREADCRUMB)
        .read("date")
    )


def trip_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and load raw GPS readings; return the Trip table."""
    return (
        _build_breadcrumb_warehouse(spark, data_dir, DEFAULTS)
        .table(tables.TRIP)
        .read("date")
    )


def breadcrumb_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected reading with the first validation rule it failed."""
    warehouse = Warehouse.scratch(spark)
    screening.screen_breadcrumbs(
        read_for_parsing(spark, data_dir, "breadcrumb_records"), warehouse
    )
    rejected_df = warehouse.table(tables.BREADCRUMB_QUARANTINE).read("date")
    return rejected_df.select("seq", "batch_id", "trip_id", "rule")


def breadcrumb_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed readings or trips per batch and rule, without loading them."""
    checked = check_breadcrumbs(read_for_parsing(spark, data_dir, "breadcrumb_records"))
    return _write_and_read_back(tables.BREADCRUMB_REPORT, checked.report())


def stop_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, decode and load raw stop records; return the Stop table."""
    return (
        _build_stop_warehouse(spark, data_dir, DEFAULTS).table(tables.STOP).read("date")
    )


def stop_literal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Stop table with the literal rule profile, for migration reconciliation."""
    return (
        _build_stop_warehouse(spark, data_dir, LITERAL).table(tables.STOP).read("date")
    )


def stop_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily JSON snapshots of a stop load: all valid records, including duplicates."""
    return (
        _build_stop_warehouse(spark, data_dir, DEFAULTS)
        .table(tables.STOP_SNAPSHOT)
        .read("date")
    )


def stop_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected stop record with the first validation rule it failed."""
    warehouse = Warehouse.scratch(spark)
    screening.screen_stops(read_table(spark, data_dir, "stop_records"), warehouse)
    rejected_df = warehouse.table(tables.STOP_QUARANTINE).read("date")
    return rejected_df.select("seq", "batch_id", "trip_id", "rule")


def stop_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed stop records per batch and rule, without loading them."""
    checked = check_stops(read_table(spark, data_dir, "stop_records"))
    return _write_and_read_back(tables.STOP_REPORT, checked.report())


def feeds_to_fixed_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw feeds; return each trip's vehicle, route, direction and service type."""
    return _load_both_feeds(Warehouse.scratch(spark), data_dir, DEFAULTS).select(
        *schemas.TRIP
    )


def warehouse_load_and_uniquify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds with sequential ids and deduplicate; return FIXED_TRIP with reading counts."""
    warehouse = NumberedWarehouse.scratch(spark)
    _load_both_feeds(warehouse, data_dir, DEFAULTS)
    warehouse.uniquify()
    trip_stats_df = (
        warehouse.table(tables.BREADCRUMB)
        .read()
        .groupBy("trip_id")
        .agg(
            count("*").alias("breadcrumb_rows"), F.max("id").alias("last_breadcrumb_id")
        )
    )
    view_df = spark.table(warehouse.qualified(trip_view.VIEW_NAME))
    trips_df = view_df.select("trip_row_id", "stop_row_id", *schemas.TRIP)
    return lookup_join(trips_df, trip_stats_df, ["trip_id"]).fillna(
        0, "breadcrumb_rows"
    )


def fixed_trip_literal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FIXED_TRIP built with the literal rule profile, plus the unmatched Trip rows."""
    warehouse = Warehouse.scratch(spark)
    view_df = _load_both_feeds(warehouse, data_dir, LITERAL).withColumn(
        "in_view", lit(True)
    )
    trips_df, stops_df = (
        warehouse.table(spec).read() for spec in (tables.TRIP, tables.STOP)
    )
    column_renames = {"service_key": "trip_service_key", "direction": "trip_direction"}
    unmatched_df = trips_df.join(stops_df, "trip_id", "left_anti").withColumnsRenamed(
        column_renames
    )
    combined_df = view_df.unionByName(
        unmatched_df.withColumn("in_view", lit(False)), allowMissingColumns=True
    )
    trip_columns = ["trip_id", "route_id", "vehicle_id", *column_renames.values()]
    return combined_df.select(
        col("batch_id").cast("date"), *trip_columns, *column_renames, "in_view"
    )


def idle_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both topics in batches closed by a ten-second idle timeout; return all three tables."""
    warehouse = Warehouse.scratch(spark)
    bursts.load_idle_batches(read_table(spark, data_dir, "topic_messages"), warehouse)
    loaded_df = tables.union_loaded_tables(
        lambda spec: warehouse.table(spec).read("timestamp")
    )
    return loaded_df.withColumnRenamed("batch_id", "batch_start")


def daily_run_from_landed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline on fetched responses and pages; return row counts per day."""
    return daily.run_daily(
        read_for_parsing(spark, data_dir, "feed_responses"),
        read_for_parsing(spark, data_dir, "stop_pages"),
        Warehouse.scratch(spark),
    )


def breadcrumb_backfill(
    spark: SparkSession, data_dir: str, days: int = 7, speed_limit_mph: float = 65
) -> DataFrame:
    """Load all readings, backfill the last ``days`` with a new speed limit, and compare row counts."""
    warehouse = _build_breadcrumb_warehouse(spark, data_dir, DEFAULTS)
    breadcrumb_table = warehouse.table(tables.BREADCRUMB)
    report_table = warehouse.table(tables.BREADCRUMB_REPORT)
    baseline_df = counts.count_by_batch(
        report_table.read("date"), count=breadcrumb_table.read("date")
    )
    baseline_df = checkpoint_to_scratch(baseline_df, "rows-before")
    end_date = baseline_df.agg(F.max("batch_id")).first()[0] or dt.date.today()
    start_date = end_date - dt.timedelta(days - 1)
    raw_df = read_for_parsing(spark, data_dir, "breadcrumb_records")
    loads.backfill(
        raw_df,
        warehouse,
        start_date,
        end_date,
        replace(DEFAULTS, speed_limit_mph=speed_limit_mph),
    )
    comparison_df = counts.count_by_batch(
        baseline_df, rows_before=baseline_df, rows_after=breadcrumb_table.read("date")
    )
    is_reprocessed = (col("batch_id") >= start_date).alias("reprocessed")
    return comparison_df.select("batch_id", is_reprocessed, "rows_before", "rows_after")


def _save_feed_files(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_path(spark, "feed-files")
    feeds.save_bodies(read_for_parsing(spark, data_dir, "feed_responses"), folder)
    return folder


def breadcrumb_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fetched feed as files and load each as its own batch; return counts per file."""
    warehouse = Warehouse.scratch(spark)
    loads.load_feed_files(_save_feed_files(spark, data_dir), warehouse)
    file_counts_df = counts.count_rows_by_file(warehouse).withColumnRenamed(
        "batch_id", "response_id"
    )
    return file_counts_df.withColumn(
        "response_id", feeds.parse_response_id("response_id")
    )


def breadcrumb_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the GPS feed by day; return each entry's counts of elements and superseded fetches."""
    warehouse = Warehouse.scratch(spark)
    responses_df = read_for_parsing(spark, data_dir, "feed_responses")
    with cached(feeds.split_responses(responses_df)) as elements_df:
        archives.archive_feed(elements_df, warehouse)
        latest_responses_df = checkpoint_to_scratch(
            archives.latest_usable_responses(elements_df), "fetches"
        )
    entry_keys = ["batch_id", "source_id", "response_id"]
    archived_df = warehouse.table(tables.FEED_ARCHIVE).read("date")
    element_counts_df = archived_df.groupBy(*entry_keys).agg(
        count("record_no").alias("elements")
    )
    return lookup_join(element_counts_df, latest_responses_df, entry_keys)


def _create_scratch_broker(spark: SparkSession) -> FolderBroker:
    return FolderBroker(spark, scratch_path(spark, "topics"))


def _read_published_messages(broker: FolderBroker) -> DataFrame:
    string_columns = {
        name: col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return broker.messages().withColumns(string_columns)


def breadcrumb_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish fetched GPS responses, one message per element; return the topic's messages."""
    broker = _create_scratch_broker(spark)
    responses_df = read_for_parsing(spark, data_dir, "feed_responses")
    publishing.publish_feed(responses_df, Warehouse.scratch(spark), broker)
    return records.decode(
        _read_published_messages(broker), col("msg_value"), records.BREADCRUMB_FEED
    ).select(
        col("origin").cast("bigint").alias("response_id"),
        col("position").alias("record_no"),
        "topic",
        "msg_key",
        "msg_value",
        col("event_no_trip").alias("trip_text"),
        col("act_time").alias("time_text"),
    )


def breadcrumb_archive_replay(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2023, 12, 1)
) -> DataFrame:
    """Save the fetched feed as files and replay them; return the topic's decoded messages."""
    broker = _create_scratch_broker(spark)
    publishing.replay_files(spark, _save_feed_files(spark, data_dir), broker, run_date)
    return records.decode(
        _read_published_messages(broker), col("msg_value"), records.BREADCRUMB_FEED
    ).select(
        feeds.parse_response_id("origin").alias("response_id"),
        col("position").alias("record_no"),
        "msg_key",
        *schemas.RAW_BREADCRUMB,
    )


def stop_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one stop record per trip from fetched pages; return the daily archive."""
    warehouse = Warehouse.scratch(spark)
    with cached(
        pages.extract_stops(read_for_parsing(spark, data_dir, "stop_pages"))
    ) as extracted_df:
        archives.archive_stops(extracted_df, warehouse)
    archived_df = warehouse.table(tables.STOP_ARCHIVE).read("date")
    return archived_df.select("page_id", "trip_no", "batch_id", *schemas.STOP_RECORD)


def stop_page_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stop records from fetched pages; return the topic's messages with parsed values."""
    broker = _create_scratch_broker(spark)
    pages_df = read_for_parsing(spark, data_dir, "stop_pages")
    publishing.publish_stop_pages(pages_df, Warehouse.scratch(spark), broker)
    return _read_published_stops(broker, col("origin").cast("bigint"), "trip_no")


def stop_archive_replay(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2023, 12, 1)
) -> DataFrame:
    """Save pages as files, extract their records to JSON files and replay them; return the messages."""
    pages_dir, records_dir = (
        scratch_path(spark, name) for name in ("pages", "stop-files")
    )
    pages.save_pages(read_for_parsing(spark, data_dir, "stop_pages"), pages_dir)
    extracted_df = pages.extract_stops(
        pages.read_page_files(spark, pages_dir, run_date)
    )
    pages.save_stop_records(extracted_df, records_dir)
    broker = _create_scratch_broker(spark)
    publishing.replay_files(spark, records_dir, broker, run_date, STOP_TOPIC)
    return _read_published_stops(
        broker, parse_key_from_path("origin", "page_id"), "record_no"
    )


def _read_published_stops(
    broker: FolderBroker, page_id: Column, position: str
) -> DataFrame:
    record = from_json("msg_value", schemas.to_ddl(schemas.STOP_RECORD))
    lineage_columns = page_id.alias("page_id"), col("position").alias(position)
    messages_df = _read_published_messages(broker).withColumn("record", record)
    return messages_df.select(
        *lineage_columns, "topic", "msg_key", "msg_value", "record.*"
    )


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that are not JSON objects to a dead-letter table, with the rejection reason."""
    rejected_df = records.rejected_messages(
        read_for_parsing(spark, data_dir, "topic_messages")
    )
    dead_letters_df = rejected_df.withColumn("batch_id", records.message_batch_id())
    return _write_and_read_back(tables.DEAD_LETTERS, dead_letters_df, "string").select(
        *schemas.MESSAGE_ID, "reason", records.payload_bytes().alias("value_bytes")
    )


def fixed_trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define FIXED_TRIP over the stored Trip and Stop tables; return its rows."""
    trips_path = f"{data_dir}/stored_trips.parquet"
    stops_path = f"{data_dir}/stored_stops.parquet"
    return trip_view.define_view_on_files(spark, trips_path, stops_path)


def fixed_trip_uniquified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize FIXED_TRIP as a table after deduplicating Trip and Stop."""
    trips_df, stops_df = read_stored(spark, data_dir, "trips", "stops")
    trip_view.report_unknown_labels(stops_df)
    return checkpoint_to_scratch(
        trip_view.build_deduplicated_fixed_trips(trips_df, stops_df), "fixed-trip"
    )


def _deduplicate_stored_table(
    spark: SparkSession, data_dir: str, layout: history.TableLayout
) -> DataFrame:
    table = history.NumberedHistory(spark, scratch_path(spark, "history"), layout)
    table.adopt(read_table(spark, data_dir, layout.stored_table))
    table.uniquify()
    return table.read().drop("batch_id")


def uniquify_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored BreadCrumb table, keeping the latest row per trip and timestamp."""
    return _deduplicate_stored_table(spark, data_dir, history.BREADCRUMBS)


def uniquify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored Trip table, keeping the latest row per trip and route."""
    return _deduplicate_stored_table(spark, data_dir, history.TRIPS)


def uniquify_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored Stop table, keeping the latest row per trip."""
    return _deduplicate_stored_table(spark, data_dir, history.STOPS)


def _append_to_stored_table(
    spark: SparkSession, data_dir: str, layout: history.TableLayout
) -> DataFrame:
    table = history.NumberedHistory(spark, scratch_path(spark, "history"), layout)
    table.adopt(read_table(spark, data_dir, layout.stored_table))
    table.append(
        layout.new_rows(read_for_parsing(spark, data_dir, layout.raw_table), DEFAULTS)
    )
    return table.read()


def breadcrumb_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored BreadCrumb table after appending new batches with sequential ids."""
    return _append_to_stored_table(spark, data_dir, history.BREADCRUMBS)


def trip_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Trip table after appending new batches with sequential ids."""
    return _append_to_stored_table(spark, data_dir, history.TRIPS)


def stop_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Stop table after appending new batches with sequential ids."""
    return _append_to_stored_table(spark, data_dir, history.STOPS)


def _upsert_into_stored_table(
    spark: SparkSession, data_dir: str, layout: history.TableLayout
) -> DataFrame:
    table = history.MergedHistory(spark, scratch_path(spark, "history"), layout)
    table.adopt(read_table(spark, data_dir, layout.stored_table))
    table.merge(
        layout.new_rows(read_for_parsing(spark, data_dir, layout.raw_table), DEFAULTS)
    )
    return table.read()


def breadcrumb_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored BreadCrumb table after upserting new readings by trip and timestamp."""
    return _upsert_into_stored_table(spark, data_dir, history.BREADCRUMBS)


def trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Trip table after upserting new trips by trip and route."""
    return _upsert_into_stored_table(spark, data_dir, history.TRIPS)


def stop_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Stop table after upserting new stop records by trip."""
    return _upsert_into_stored_table(spark, data_dir, history.STOPS)
