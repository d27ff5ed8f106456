"""Streaming jobs on raw messages. Each stores its output and checkpoint under one folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    sha2,
)

from fleetloom import schemas
from fleetloom.functions.json_text import is_object
from fleetloom.monitoring.topics import IDLE_GAP_SECONDS
from fleetloom.operators.keyed import latest_per_key
from fleetloom.operators.sessions import merge_spans
from fleetloom.sources.records import message_batch_id, payload_bytes, payload_text
from fleetloom.sources.versioned import VersionedTable, hash_partition
from fleetloom.sources.warehouse import TableSpec, Warehouse
from fleetloom.streaming.running import StreamJob, add_once, first_seen, for_each_batch

log = logging.getLogger(__name__)

_VALUES_PER_FILE = 50_000

PASSED_MESSAGES = TableSpec(
    "passed_messages",
    schemas.MESSAGE | {"value_sha256": "string"},
    subpartitions={"epoch": "bigint"},
)


def dump_text(messages: DataFrame, folder: str) -> StreamJob:
    """Write every delivery's value as a line of text, partitioned by topic.

    Null values and invalid UTF-8 are skipped, and counted in the metric ``dump.skipped``.
    """
    lines = messages.select("topic", payload_text().alias("value"))
    observed_df = lines.observe(
        "dump", count_if(col("value").isNull()).alias("skipped")
    )
    writer = observed_df.dropna().writeStream.format("text").partitionBy("topic")

    def read_lines() -> DataFrame:
        reader = messages.sparkSession.read.schema("value string, topic string")
        # Read whole files because the line reader would drop a leading byte-order mark.
        files = reader.text(f"{folder}/lines", wholetext=True)
        line = explode(regexp_extract_all("value", lit("([^\n]*+)\n"), 1))
        topic = coalesce("topic", lit("")).alias("topic")
        result_df = files.select(topic, line.alias("line"))
        # Until the first file is written, there is no partition directory to infer the topic from.
        return result_df if result_df.inputFiles() else result_df.filter("false")

    options = {"path": f"{folder}/lines", "checkpointLocation": f"{folder}/checkpoint"}
    return StreamJob(
        writer.options(**options, maxRecordsPerFile=_VALUES_PER_FILE), read_lines
    )


def count_messages(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain counts of consumed, accepted and rejected deliveries per topic and publish date."""
    group_keys = ["topic", "batch_id"]
    flagged_df = messages.withColumn("is_record", is_object(payload_text()))
    counters = [
        count("*").alias("consumed"),
        count_if("is_record").alias("accepted"),
        count_if(~col("is_record")).alias("rejected"),
    ]
    counts = (
        flagged_df.observe("messages", *counters)
        .groupBy("topic", message_batch_id())
        .agg(
            *counters,
            F.sum(payload_bytes()).alias("value_bytes"),
            F.max("msg_time").alias("last_time"),
        )
    )
    spark = messages.sparkSession
    table = VersionedTable(
        spark, f"{folder}/counts", dict(counts.dtypes), hash_partition("topic")
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        table.merge(batch_df, lambda df: latest_per_key(df, group_keys, ["consumed"]))
        log.info("Message counts are current up to micro-batch %d", epoch)

    writer = for_each_batch(counts, f"{folder}/checkpoint", write_batch)
    return StreamJob(writer.outputMode("update"), table.read)


def cut_idle_batches(
    messages: DataFrame, folder: str, gap_seconds: int = IDLE_GAP_SECONDS
) -> StreamJob:
    """Sessionize each topic's deliveries by idle gap and store the sessions, including open ones.

    There is no watermark, so an arbitrarily late message can still merge two sessions.
    """

    def merge_sessions(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["topic"], gap_seconds, ["deliveries"])

    spans = messages.selectExpr(
        "topic", "msg_time AS first_time", "msg_time AS last_time", "1L AS deliveries"
    )
    spark = messages.sparkSession
    table = VersionedTable(
        spark, f"{folder}/batches", dict(spans.dtypes), hash_partition("topic")
    )

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        add_once(table, merge_sessions(batch_df), merge_sessions, epoch)

    return StreamJob(
        for_each_batch(spans, f"{folder}/checkpoint", write_batch), table.read
    )


def pass_distinct_payloads(messages: DataFrame, folder: str) -> StreamJob:
    """Deduplicate messages by topic, key and value, regardless of how late a duplicate arrives."""
    dedup_keys = ["value_sha256", "topic", "msg_key"]
    table = Warehouse(messages.sparkSession, folder).table(PASSED_MESSAGES)

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        with first_seen(batch_df, dedup_keys, table, epoch) as new_messages:
            table.write(new_messages)

    hashed_df = messages.filter("msg_value IS NOT NULL").withColumns(
        {"batch_id": message_batch_id(), "value_sha256": sha2("msg_value", 256)}
    )
    writer = for_each_batch(hashed_df, f"{folder}/checkpoint", write_batch)
    return StreamJob(writer, lambda: table.read().drop("epoch"))
