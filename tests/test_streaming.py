"""Test that streaming output matches the specification regardless of batching, order or restarts."""

import logging
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetloom.plans import loads, tables
from fleetloom.sources.inputs import read_table, stream_table
from fleetloom.sources.records import payload_bytes
from fleetloom.sources.warehouse import Warehouse
from fleetloom.streaming import messages, trips
from tests import odd_tables
from tests.builders import readings, table
from tests.support import to_multiset, connect


def wrap_with_warehouse(consumer):
    return lambda stream_df, path: consumer(
        stream_df, Warehouse(stream_df.sparkSession, path)
    )


def delete_last_checkpoint_commit(base_dir: Path) -> None:
    """Delete the last commit to simulate a crash between writing and committing a micro-batch."""
    (commits_dir,) = base_dir.glob("**/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def test_dump_text_preserves_leading_byte_order_mark(spark, tmp_path):
    message = {"topic": "t", "msg_value": "\ufeff{}\r\n".encode()}
    data_dir = odd_tables.write(tmp_path, {"topic_messages": [message]})
    job = messages.dump_text(
        stream_table(spark, data_dir, "topic_messages"), f"{tmp_path}/dump"
    )
    assert to_multiset(job.catch_up(), "line") == {("\ufeff{}\r",): 1, ("",): 1}


def test_dump_text_logs_skipped_message_count(spark, odd_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO, "fleetloom")
    messages.dump_text(
        stream_table(spark, odd_dir, "topic_messages"), str(tmp_path)
    ).catch_up()
    values = pq.read_table(f"{odd_dir}/topic_messages.parquet")["msg_value"].to_pylist()
    skipped_count = sum(value is None or value.startswith(b"\xff") for value in values)
    assert skipped_count and f"'skipped': {skipped_count}}}" in caplog.text
