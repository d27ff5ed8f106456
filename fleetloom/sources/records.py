"""Decoding of JSON records from topic messages or feed elements."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from fleetloom import schemas
from fleetloom.functions.json_text import is_json, is_object, object_fields, decode_utf8
from fleetloom.operators.barriers import parse_once
from fleetloom.settings import BREADCRUMB_TOPIC, STOP_TOPIC


@dataclass(frozen=True)
class Feed:
    """A feed's topic, its raw columns, and the JSON keys that they are read from."""

    topic: str
    fields: schemas.Columns
    json_keys: list[str]


BREADCRUMB_FEED = Feed(
    BREADCRUMB_TOPIC, schemas.RAW_BREADCRUMB, schemas.BREADCRUMB_JSON_KEYS
)
STOP_FEED = Feed(STOP_TOPIC, schemas.RAW_STOP, schemas.STOP_JSON_KEYS)


def decode(df: DataFrame, text: Column, feed: Feed) -> DataFrame:
    """Add the feed's raw fields and ``is_record``, which is true only for a JSON object.

    Unknown keys are dropped and missing keys become null.
    """
    parsed_df = parse_once(df, "_record", object_fields(text, feed.json_keys))
    fields = (
        f"_record.{key} AS {name}" for key, name in zip(feed.json_keys, feed.fields)
    )
    return parsed_df.selectExpr(
        *df.columns, "_record IS NOT NULL AS is_record", *fields
    )


def payload_text() -> Column:
    """Return the message value as text, or null if it is not valid UTF-8."""
    return decode_utf8(col("msg_value"))


def payload_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return coalesce(octet_length("msg_value"), lit(0))


def message_batch_id() -> Column:
    """Return the message key (the publish date) as a string ``batch_id``."""
    return col("msg_key").cast("string").alias("batch_id")


def reject_reason() -> Column:
    """Return the rejection reason for a message that is not a valid record."""
    return (
        when(payload_bytes() == 0, "empty")
        .when(payload_text().isNull(), "not_utf8")
        .when(is_json(payload_text()), "not_object")
        .otherwise("not_json")
    )


def decode_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Decode the feed's records with their partition and offset, deduplicating redeliveries."""
    decoded_df = decode(
        messages.filter(col("topic") == feed.topic), payload_text(), feed
    )
    columns = ["msg_partition", "msg_offset", message_batch_id(), *feed.fields]
    return decoded_df.filter("is_record").select(*columns).distinct()


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return non-record messages in full with a ``reason``, deduplicating redeliveries."""
    flagged_df = parse_once(messages, "is_record", is_object(payload_text()))
    rejected_df = (
        flagged_df.filter("NOT is_record")
        .drop("is_record")
        .dropDuplicates(schemas.MESSAGE_ID)
    )
    return rejected_df.withColumn("reason", reject_reason())
