"""Load messages in batches delimited by idle gaps, regardless of their message keys."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetloom import schemas
from fleetloom.functions.clock import local_date
from fleetloom.monitoring.topics import IDLE_GAP_SECONDS
from fleetloom.operators.sessions import label_sessions
from fleetloom.plans.loads import load_breadcrumbs, load_stops
from fleetloom.runtime import checkpoint_to_scratch, run_concurrently
from fleetloom.settings import DEFAULTS, Settings
from fleetloom.sources.records import (
    BREADCRUMB_FEED,
    STOP_FEED,
    Feed,
    decode,
    payload_text,
)
from fleetloom.sources.warehouse import Warehouse, loads_in

log = logging.getLogger(__name__)

_START_IN_UTC = """
    string(timestampadd(MICROSECOND, unix_micros(session_start), TIMESTAMP_NTZ '1970-01-01')) || 'Z'
"""


def load_idle_batches(
    messages: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    gap_seconds: int = IDLE_GAP_SECONDS,
) -> None:
    """Validate and load both topics, starting a new batch after any gap over ``gap_seconds``.

    A batch is identified by its first message's timestamp and stored under that local date. Those
    days are overwritten, so ``messages`` must contain all batches of each day. Messages that are
    not records still extend a batch, but are not loaded.
    """

    def load_topic(feed: Feed, loader: Callable[..., None]) -> None:
        deduplicated = messages.filter(col("topic") == feed.topic).dropDuplicates(
            schemas.MESSAGE_ID
        )
        labelled = label_sessions(
            deduplicated, ["topic"], "msg_time", gap_seconds
        ).select(
            expr(_START_IN_UTC).alias("batch_id"),
            local_date("session_start", settings.time_zone)
            .cast("string")
            .alias("load_id"),
            col("msg_partition").alias("origin"),
            col("msg_offset").alias("seq"),
            "msg_value",
        )
        decoded = decode(labelled, payload_text(), feed)
        decoded = checkpoint_to_scratch(decoded.drop("msg_value"), "bursts")
        if skipped_count := decoded.filter("NOT is_record").count():
            log.warning(
                "%s: skipped %d values that are not records", feed.topic, skipped_count
            )
        loader(decoded.filter("is_record"), warehouse, settings, loads_in(decoded))

    run_concurrently(
        warehouse.spark,
        partial(load_topic, BREADCRUMB_FEED, load_breadcrumbs),
        partial(load_topic, STOP_FEED, load_stops),
    )
