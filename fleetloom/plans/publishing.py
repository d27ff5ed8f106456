"""Producers that publish fetched or saved feeds as one message per record, keyed by day.

Records are not validated here. Each public function returns the number of messages delivered.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetloom import schemas
from fleetloom.functions.json_text import to_object
from fleetloom.plans import tables
from fleetloom.plans.archives import archive_feed, archive_stops
from fleetloom.runtime import cached
from fleetloom.settings import BREADCRUMB_TOPIC, STOP_TOPIC
from fleetloom.sources.brokers import Broker
from fleetloom.sources.feeds import read_feed_files, split_responses
from fleetloom.sources.pages import extract_stops, is_stop_record
from fleetloom.sources.warehouse import Warehouse


def publish_feed(responses_df: DataFrame, warehouse: Warehouse, broker: Broker) -> int:
    """Archive fetched GPS responses, then publish every element of the usable ones."""
    with cached(split_responses(responses_df)) as elements_df:
        archive_feed(elements_df, warehouse)
        messages_df = _build_element_messages(
            elements_df, BREADCRUMB_TOPIC, col("batch_id"), "response_id"
        )
        return broker.publish(messages_df)


def replay_files(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    run_date: dt.date | None = None,
    topic: str = BREADCRUMB_TOPIC,
) -> int:
    """Publish every element of saved JSON-array files, keyed by ``run_date`` (default: today)."""
    day = lit(run_date or dt.date.today())
    with cached(read_feed_files(spark, folder)) as elements_df:
        return broker.publish(_build_element_messages(elements_df, topic, day, "file"))


def replay_feed_archive(warehouse: Warehouse, broker: Broker, day: dt.date) -> int:
    """Republish one day's archived GPS feed, keyed by that day."""
    archived_df = warehouse.table(tables.FEED_ARCHIVE).read(loads=[str(day)])
    messages_df = _build_element_messages(
        archived_df, BREADCRUMB_TOPIC, col("batch_id"), "response_id"
    )
    return broker.publish(messages_df)


def publish_stop_pages(pages: DataFrame, warehouse: Warehouse, broker: Broker) -> int:
    """Archive the per-trip records from fetched stop reports, then publish them."""
    with cached(extract_stops(pages)) as extracted_df:
        archive_stops(extracted_df, warehouse)
        return broker.publish(
            _build_stop_messages(extracted_df.filter(is_stop_record()))
        )


def replay_stop_archive(warehouse: Warehouse, broker: Broker, day: dt.date) -> int:
    """Republish one day's archived stop records, keyed by that day."""
    archived_df = warehouse.table(tables.STOP_ARCHIVE).read(loads=[str(day)])
    return broker.publish(_build_stop_messages(archived_df))


def _build_element_messages(
    elements_df: DataFrame, topic: str, day: Column, origin_column: str
) -> DataFrame:
    records_df = elements_df.filter(col("record_no").isNotNull())
    return records_df.select(
        *_outgoing_message_columns(
            topic, day, col("element"), origin_column, "record_no"
        )
    )


def _build_stop_messages(records_df: DataFrame) -> DataFrame:
    value = to_object(*schemas.STOP_RECORD)
    return records_df.select(
        *_outgoing_message_columns(
            STOP_TOPIC, col("batch_id"), value, "page_id", "trip_no"
        )
    )


def _outgoing_message_columns(
    topic: str, day: Column, value: Column, origin_column: str, position_column: str
) -> list[Column]:
    return [
        lit(topic).alias("topic"),
        day.cast("string").alias("msg_key"),
        value.alias("msg_value"),
        col(origin_column).alias("origin"),
        col(position_column).alias("position"),
    ]
