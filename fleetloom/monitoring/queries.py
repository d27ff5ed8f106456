"""Inspection queries and health checks for each pipeline stage, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.functions.clock import day_type
from fleetloom.monitoring import consistency, fetches, profiles, records, topics
from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.quality.casting import TYPED_FIELDS, cast_breadcrumbs, reading_timestamp
from fleetloom.sources import pages
from fleetloom.sources.inputs import read_for_parsing, read_stored, read_table
from fleetloom.sources.records import BREADCRUMB_FEED, STOP_FEED, decode_messages
from fleetloom.sources.warehouse import Warehouse


def feed_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report GPS feed failures and days of lost data per depot endpoint."""
    return fetches.summarise_source_health(
        read_for_parsing(spark, data_dir, "feed_responses")
    )


def page_extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extraction counts per stop report, to detect broken pages and layout changes."""
    return pages.extraction_counts(read_for_parsing(spark, data_dir, "stop_pages"))


def stop_page_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all data rows from every trip table, including per-stop detail that loads omit."""
    rows = pages.extract_all_rows(read_for_parsing(spark, data_dir, "stop_pages"))
    return rows.drop("batch_id")


def stop_page_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and trips rejected during extraction, with the reason."""
    extracted = pages.extract_stops(read_for_parsing(spark, data_dir, "stop_pages"))
    return extracted.filter("fault IS NOT NULL").select(
        "page_id", "trip_no", "trip_id", "fault"
    )


def breadcrumb_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode breadcrumb messages into a raw table, with each message's position in the topic."""
    return decode_messages(
        read_for_parsing(spark, data_dir, "topic_messages"), BREADCRUMB_FEED
    )


def stop_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stop messages into a raw table, with each message's position in the topic."""
    return decode_messages(read_table(spark, data_dir, "topic_messages"), STOP_FEED)


def idle_gap_batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored message to a batch using a ten-second idle gap."""
    return topics.label_idle_batches(read_table(spark, data_dir, "topic_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost and redelivered messages per topic partition."""
    return topics.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys seen on each topic, including those dropped during decoding."""
    return topics.detect_schema_drift(
        read_for_parsing(spark, data_dir, "topic_messages")
    )


def breadcrumb_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every raw reading and add its event time, day type and unparseable fields."""
    typed = cast_breadcrumbs(read_for_parsing(spark, data_dir, "breadcrumb_records"))
    return typed.withColumn("tstamp", reading_timestamp()).select(
        "seq",
        *TYPED_FIELDS,
        "tstamp",
        day_type("tstamp").alias("day_class"),
        "junk_fields"
    )


def trip_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with poor satellite coverage, an implausible distance or multiple vehicles."""
    return check_breadcrumbs(
        read_for_parsing(spark, data_dir, "breadcrumb_records")
    ).audits()


def rule_profile_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings dropped by only the intended or only the literal rules, by batch and rule."""
    return profiles.compare_rule_profiles(
        read_for_parsing(spark, data_dir, "breadcrumb_records")
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and invalid values, range and length per batch and raw breadcrumb field."""
    return records.profile_fields(
        read_for_parsing(spark, data_dir, "breadcrumb_records")
    )


def late_and_replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and count duplicate readings within and across batches."""
    return records.measure_lateness_and_replays(
        read_for_parsing(spark, data_dir, "breadcrumb_records")
    )


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a missing feed and compare daily volumes week over week."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("breadcrumb_records", "stop_records")
    )
    return records.check_volumes(*feeds)


def daily_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips, vehicles and positions per batch and trailing week from stored sketches."""
    sketches = Warehouse.scratch(spark).table(records.BATCH_SKETCHES)
    sketches.write(
        records.sketch_batches(read_table(spark, data_dir, "breadcrumb_records"))
    )
    return records.estimate_distinct(sketches.read("date"))


def heavy_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot trip ids, such as placeholders and ids repeated by stuck devices."""
    return records.find_hot_trip_keys(read_table(spark, data_dir, "breadcrumb_records"))


def trip_stop_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three loaded tables to find trips that FIXED_TRIP drops or duplicates."""
    tables = read_stored(spark, data_dir, "breadcrumbs", "trips", "stops")
    return consistency.reconcile_trips(*tables)


def service_key_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose reported service key does not match the day they ran."""
    return consistency.find_service_key_mismatches(
        *read_stored(spark, data_dir, "breadcrumbs", "stops")
    )
