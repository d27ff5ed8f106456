"""Kafka and file-based message brokers that share one message schema.

Outgoing rows have ``topic``, ``msg_key``, ``msg_value``, an ``origin`` (the source response, page
or file) and their ``position`` in it. Messages with the same origin go to one partition in order.
The message key is constant for a whole day, so it is deliberately not used for partitioning.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from fleetloom import schemas
from fleetloom.sources import files

log = logging.getLogger(__name__)

_FOLDER_MESSAGE_SCHEMA = schemas.MESSAGE | {"origin": "string", "position": "int"}

# Maps Kafka source columns to their names in the message schema.
_KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "key": "msg_key",
    "value": "msg_value",
}


class Broker(Protocol):
    """Interface for publishing messages and subscribing to topics."""

    def publish(self, messages_df: DataFrame) -> int:
        """Publish the messages and return their count. A failed delivery fails the job."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics from their earliest message, or from the reader's checkpoint."""


def _write_messages(
    messages_df: DataFrame, sink_format: str, options: Mapping[str, str]
) -> int:
    observation = Observation()
    observed_df = messages_df.observe(observation, count("*").alias("messages"))
    observed_df.write.format(sink_format).options(**options).mode("append").save()
    message_count = observation.get["messages"]
    log.info("Delivered %d messages", message_count)
    return message_count


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a folder of Parquet files. Supports only one publisher at a time."""

    spark: SparkSession
    path: str
    files_per_trigger: int | None = None

    def publish(self, messages_df: DataFrame) -> int:
        """Append the messages as a new partition, with offsets ordered by origin and position.

        Offsets are not contiguous, and previously published messages are not read.
        """
        partition_id = len(files.list_names(self.spark, self.path))
        position_columns = {
            "msg_partition": lit(partition_id),
            "msg_offset": monotonically_increasing_id(),
        }
        with_offsets_df = messages_df.orderBy("origin", "position").withColumns(
            position_columns
        )
        timestamped_df = with_offsets_df.withColumn("msg_time", current_timestamp())
        typed_columns = (
            col(name).cast(sql_type)
            for name, sql_type in _FOLDER_MESSAGE_SCHEMA.items()
        )
        return _write_messages(
            timestamped_df.select(*typed_columns),
            "parquet",
            {"path": f"{self.path}/{partition_id:08d}"},
        )

    def messages(self) -> DataFrame:
        """Read all messages published so far, including their origin and position."""
        reader = self.spark.read.schema(schemas.to_ddl(_FOLDER_MESSAGE_SCHEMA))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics' messages, oldest file first."""
        stream_df = files.stream_parquet(
            self.spark, f"{self.path}/*", schemas.MESSAGE, self.files_per_trigger
        )
        return stream_df.filter(col("topic").isin(*topics))


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Kafka. Requires Spark's ``spark-sql-kafka`` package and existing topics.

    ``partitions`` is the topics' partition count. ``options`` are passed through to the connector,
    for example ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    servers: str
    partitions: int
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> int:
        """Publish the messages with at-least-once delivery."""
        return _write_messages(
            to_kafka_rows(messages_df, self.partitions), "kafka", self._options()
        )

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics' messages."""
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self._options(),
        }
        return from_kafka_rows(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def to_kafka_rows(messages_df: DataFrame, num_partitions: int) -> DataFrame:
    """Convert messages to the Kafka sink schema, keeping each origin ordered within one task."""
    sorted_df = messages_df.repartition("origin").sortWithinPartitions(
        "origin", "position"
    )
    return sorted_df.select(
        "topic",
        pmod(F.hash("origin"), lit(num_partitions)).alias("partition"),
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""
    return kafka_df.select(
        *(col(kafka_name).alias(name) for kafka_name, name in _KAFKA_COLUMNS.items())
    )
