"""Tests for producers, brokers and the database export."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest

from fleetloom import schemas
from fleetloom.monitoring.topics import audit_offsets
from fleetloom.plans import loads, publishing, tables
from fleetloom.plans.queries import (
    breadcrumb_archive_replay,
    breadcrumb_feed_publish,
)
from fleetloom.sources.brokers import FolderBroker, from_kafka_rows, to_kafka_rows
from tests.builders import MONDAY, TUESDAY, make_stop_page, readings, table
from tests.support import to_multiset


def test_all_valid_response_elements_are_published_unchanged(spark, odd_dir):
    expected = {}
    for response in pq.read_table(f"{odd_dir}/feed_responses.parquet").to_pylist():
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        if response["status"] == 200 and isinstance(body, list):
            for record_no, element in enumerate(body):
                fields = element if isinstance(element, dict) else {}
                trip_and_time = fields.get("EVENT_NO_TRIP"), fields.get("ACT_TIME")
                expected[response["response_id"], record_no] = (
                    str(response["batch_id"]),
                    element,
                    trip_and_time,
                )

    messages = breadcrumb_feed_publish(spark, odd_dir).collect()
    assert len(messages) == len(expected) > 0
    for message in messages:
        actual = (
            message.msg_key,
            json.loads(message.msg_value),
            (message.trip_text, message.time_text),
        )
        assert actual == expected.pop((message.response_id, message.record_no))


def test_file_replay_preserves_order_across_publishes(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    for name in "abcde":
        (tmp_path / "saved" / name).write_text(json.dumps(list(range(30)), indent=1))
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    assert (
        publishing.replay_files(spark, str(tmp_path / "saved"), broker, MONDAY) == 150
    )
    assert publishing.replay_files(spark, str(tmp_path / "saved"), broker) == 150

    messages = (
        broker.messages()
        .filter("origin LIKE '%/c'")
        .orderBy(*schemas.MESSAGE_ID)
        .collect()
    )
    days = [MONDAY, dt.date.today()]
    assert [(m.msg_key.decode(), int(m.msg_value)) for m in messages] == [
        (str(day), n) for day in days for n in range(30)
    ]
    for partition in audit_offsets(broker.messages()).collect():
        assert partition.deliveries == partition.messages == 150


def test_feed_archive_replays_latest_responses_for_day(spark, warehouse, tmp_path):
    monday_rows = [
        (1, MONDAY, 1, 200, "[1]"),
        (2, MONDAY, 1, 200, '[{"é":\n1.50}, null]'),
    ]
    responses_df = table(
        spark, "feed_responses", [*monday_rows, (3, TUESDAY, 1, 200, "[3]")]
    )
    live_broker, replay_broker = (
        FolderBroker(spark, str(tmp_path / name)) for name in ("live", "replayed")
    )
    assert publishing.publish_feed(responses_df, warehouse, live_broker) == 4
    assert publishing.replay_feed_archive(warehouse, replay_broker, MONDAY) == 2
    messages = replay_broker.messages().orderBy("msg_offset").collect()
    assert [message.msg_value.decode() for message in messages] == [
        '{"é":\n1.50}',
        "null",
    ]


def test_stop_archive_replay_matches_live_messages(spark, warehouse, tmp_path):
    html = make_stop_page((100000001, 7, "", "W"), (100000001, 7, "", "W"))
    pages_df = table(
        spark, "stop_pages", [(1, MONDAY, 1, 200, html), (2, TUESDAY, 1, 200, html)]
    )
    live_broker, replay_broker = (
        FolderBroker(spark, str(tmp_path / name)) for name in ("live", "replayed")
    )
    assert publishing.publish_stop_pages(pages_df, warehouse, live_broker) == 4
    assert publishing.replay_stop_archive(warehouse, replay_broker, MONDAY) == 2
    assert to_multiset(
        replay_broker.messages().drop("msg_time", "msg_offset")
    ) == to_multiset(
        live_broker.messages().filter("origin = '1'").drop("msg_time", "msg_offset")
    )


def test_kafka_rows_keep_each_origin_in_order_on_one_partition(spark):
    outgoing_df = spark.range(200).selectExpr(
        "'t' AS topic",
        "string(id % 5) AS msg_key",
        "string(200 - id) AS msg_value",
        "id % 5 AS origin",
        "200 - id AS position",
    )
    kafka_df = to_kafka_rows(outgoing_df, 3)
    messages = [row for row in kafka_df.collect() if row.key == b"2"]
    assert len({row.partition for row in messages}) == 1
    assert [int(row.value) for row in messages] == list(range(3, 200, 5))
    received_df = kafka_df.selectExpr(
        "*", "0L AS offset", "current_timestamp() AS timestamp"
    )
    assert dict(from_kafka_rows(received_df).dtypes) == schemas.MESSAGE


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    outgoing_df = spark.sql(
        "SELECT 't' topic, 'k' msg_key, 'v' msg_value, 1 origin, 0 position"
    )
    broker = FolderBroker(spark, str(tmp_path))
    broker.publish(outgoing_df)
    for file in tmp_path.glob("*/part-*"):
        file.write_text("made unreadable for the test")
    assert broker.publish(outgoing_df) == 1
