"""BreadCrumb, Trip and Stop history tables that accumulate rows across batches.

Batches are loaded independently, so a reading sent on two days is loaded twice. There are two
deduplication strategies: :class:`NumberedHistory` appends rows with sequential ids and
deduplicates periodically, while :class:`MergedHistory` upserts rows as batches arrive.

Both are initialized from an existing table with an ``id`` column, and accept validated rows
with a date-typed ``batch_id`` and an ``arrival`` column.
"""

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    create_map,
    lit,
    max_by,
    row_number,
    when,
)

from fleetloom import schemas
from fleetloom.operators.keyed import deduplicate_non_null_keys, lookup_join
from fleetloom.operators.sequence import counter_block
from fleetloom.quality.breadcrumbs import check_breadcrumbs
from fleetloom.quality.stops import check_stops
from fleetloom.runtime import cached
from fleetloom.settings import Settings
from fleetloom.sources.versioned import (
    VersionedTable,
    day_partition,
    id_range_partition,
)

_BLOCK_KEYS = ["batch_id", "block"]
_MAX_BROADCAST_BLOCKS = 500_000


@dataclass(frozen=True)
class TableLayout:
    """Per-table configuration. ``part`` puts rows with the same natural ``key`` in one partition."""

    columns: schemas.Columns
    key: list[str]
    part: Callable[[], Column]
    stored_table: str
    raw_table: str
    new_rows: Callable[[DataFrame, Settings], DataFrame]


BREADCRUMBS = TableLayout(
    columns=schemas.BREADCRUMB,
    key=["trip_id", "tstamp"],
    part=lambda: day_partition("tstamp"),
    stored_table="stored_breadcrumbs",
    raw_table="breadcrumb_records",
    new_rows=lambda raw_df, settings: check_breadcrumbs(raw_df, settings).breadcrumbs(),
)
TRIPS = TableLayout(
    columns=schemas.TRIP,
    key=["trip_id", "route_id"],
    part=lambda: id_range_partition("trip_id"),
    stored_table="stored_trips",
    raw_table="breadcrumb_records",
    new_rows=lambda raw_df, settings: check_breadcrumbs(raw_df, settings).trips(),
)
STOPS = TableLayout(
    columns=schemas.STOP,
    key=["trip_id"],
    part=lambda: id_range_partition("trip_id"),
    stored_table="stored_stops",
    raw_table="stop_records",
    new_rows=lambda raw_df, settings: check_stops(raw_df, settings).stops(),
)
LAYOUTS = {"BreadCrumb": BREADCRUMBS, "Trip": TRIPS, "Stop": STOPS}


def _rank_in_blocks(df: DataFrame) -> DataFrame:
    """Add each row's arrival ``block`` and its ``rank`` within it, range-partitioning by block.

    Ties are broken by the remaining columns, so ranks are deterministic across task retries.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(
        "arrival", *df.drop("arrival").columns
    )
    partitioned_df = df.withColumn(
        "block", counter_block(col("arrival"))
    ).repartitionByRange(*_BLOCK_KEYS)
    return partitioned_df.withColumn("rank", row_number().over(block_window) - 1)


def _assign_sequential_ids(
    ranked_df: DataFrame, first_ids: Mapping[dt.date, int]
) -> DataFrame:
    """Assign consecutive ids in arrival order, starting each batch at its first id.

    Block offsets are broadcast to avoid shuffling the rows, unless there are too many blocks.
    """
    block_counts_df = ranked_df.groupBy(*_BLOCK_KEYS).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("batch_id").orderBy("block")
    ) - col("count")
    offsets_df = block_counts_df.select(
        *_BLOCK_KEYS, (_lookup_by_batch(first_ids) + preceding_count).alias("start")
    )
    if block_counts_df.count() <= _MAX_BROADCAST_BLOCKS:
        offsets_df = broadcast(offsets_df)
    return lookup_join(ranked_df, offsets_df, _BLOCK_KEYS).withColumn(
        "id", col("start") + col("rank")
    )


def _lookup_by_batch(values_by_batch: Mapping[dt.date, object]) -> Column:
    lookup_map = create_map(
        *(lit(value) for pair in values_by_batch.items() for value in pair)
    )
    return lookup_map[col("batch_id")]


class NumberedHistory:
    """A table whose ``id`` increases with load order. Initial rows have a null ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.layout = layout
        columns = {"id": "bigint", "batch_id": "date", **layout.columns}
        self.table = VersionedTable(spark, path, columns, layout.part())

    def adopt(self, existing_df: DataFrame) -> None:
        """Initialize the history from a copy of an existing table. No-op if already initialized."""
        if self.table.is_new():
            initial_df = existing_df.withColumn("batch_id", lit(None).cast("date"))
            self.table.commit(
                initial_df, last_id=existing_df.agg(F.max("id")).first()[0] or 0
            )

    def append(self, df: DataFrame) -> None:
        """Append only batches that have not been appended yet, so retries are idempotent."""
        metadata = self.table.notes()
        last_id = metadata.get("last_id", 0)
        appended_batches = metadata.get("batches", [])
        is_appended = (
            col("batch_id").cast("string").isin(appended_batches).eqNullSafe(True)
        )
        with cached(_rank_in_blocks(df.filter(~is_appended))) as new_df:
            partition_counts_df = new_df.groupBy(
                "batch_id", self.layout.part().alias("part")
            ).count()
            batch_stats_df = partition_counts_df.groupBy("batch_id").agg(
                F.sum("count"), max_by("part", "count")
            )
            first_ids, largest_partitions = {}, {}
            for day, row_count, partition in sorted(batch_stats_df.collect()):
                first_ids[day], largest_partitions[day], last_id = (
                    last_id + 1,
                    partition,
                    last_id + row_count,
                )
            if first_ids:
                numbered_df = self._arrange(
                    _assign_sequential_ids(new_df, first_ids), largest_partitions
                )
                batches = [*appended_batches, *map(str, first_ids)]
                self.table.append(
                    numbered_df, arranged=True, last_id=last_id, batches=batches
                )

    def _arrange(
        self, numbered_df: DataFrame, largest_partitions: Mapping[dt.date, object]
    ) -> DataFrame:
        """Shuffle only rows outside each batch's largest partition, which numbering already clusters."""
        in_largest_partition = self.layout.part().eqNullSafe(
            _lookup_by_batch(largest_partitions)
        )
        df = numbered_df.select(*self.table.columns)
        return df.filter(in_largest_partition).unionByName(
            self.table.arrange(df.filter(~in_largest_partition))
        )

    def uniquify(self) -> None:
        """Deduplicate by natural key, keeping the highest id and all rows with a null in the key.

        Only partitions that received new rows since the last deduplication are rewritten.
        """
        metadata, partitions = self.table.notes(), None
        if "unique_up_to" in metadata:
            partitions = self.table.parts_of(
                self.read().filter(col("id") > metadata["unique_up_to"])
            )
        df = self.table.read(partitions)
        deduplicated_df = deduplicate_non_null_keys(
            df, self.layout.key, ["id"], part=self.layout.part()
        )
        self.table.commit(
            deduplicated_df, arranged=True, unique_up_to=metadata.get("last_id", 0)
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()


class MergedHistory:
    """A table with the latest row per natural key. Rows with a null in the key are all kept.

    ``outcome`` compares a row with the initial table: ``kept``, ``updated`` or ``inserted``.
    Each row stores its load order, so merges are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.layout = layout
        columns = {
            **layout.columns,
            "batch_id": "date",
            "arrival": "bigint",
            "adopted": "boolean",
        }
        self.table = VersionedTable(spark, path, columns, layout.part())

    def adopt(self, existing_df: DataFrame) -> None:
        """Initialize the history from a copy of an existing table. No-op if already initialized."""
        if self.table.is_new():
            order_columns = {"batch_id": lit(None).cast("date"), "arrival": col("id")}
            initial_df = existing_df.withColumns(
                {**order_columns, "adopted": lit(True)}
            )
            self.table.commit(self._settle(initial_df), arranged=True)

    def merge(self, df: DataFrame) -> None:
        """Upsert rows, rewriting only the partitions that contain their keys."""
        self.table.merge(
            df.withColumn("adopted", lit(False)), self._settle, arranged=True
        )

    def read(self) -> DataFrame:
        """Return the current rows with their merge outcome."""
        outcome = (
            when(col("batch_id").isNull(), "kept")
            .when(col("adopted"), "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(*self.layout.columns, outcome.alias("outcome"))

    def _settle(self, df: DataFrame) -> DataFrame:
        is_initial_key = bool_or("adopted").alias("key_adopted")
        order_columns = ["batch_id", "arrival"]
        partition = self.layout.part()
        latest_df = deduplicate_non_null_keys(
            df, self.layout.key, order_columns, is_initial_key, part=partition
        )
        return latest_df.withColumn("adopted", col("key_adopted"))
