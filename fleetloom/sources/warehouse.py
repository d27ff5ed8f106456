"""The Spark SQL database that loads write to.

Every table is partitioned by ``load_id``, normally the publish date. A job overwrites exactly the
loads that it processed, so rerunning it or resuming an interrupted run is idempotent.

A consumer splits a day into *slices*, named ``<day>.<suffix>``, to overwrite them independently.
Reading or replacing a day includes all of its slices.
"""

import hashlib
import logging
import threading
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, substring_index, when

from fleetloom.runtime import scratch_path, run_concurrently
from fleetloom.schemas import Columns, to_ddl
from fleetloom.sources import files

log = logging.getLogger(__name__)

UNDATED_LOAD = "undated"


def load_id_from_batch() -> Column:
    """Derive the load ID from ``batch_id``. Batches whose ID is not a date share one load."""
    batch_id = col("batch_id").cast("string")
    return when(batch_id.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), batch_id).otherwise(
        UNDATED_LOAD
    )


def with_load_id(rows: DataFrame) -> DataFrame:
    """Add a ``load_id`` column derived from ``batch_id``, unless one already exists."""
    return (
        rows
        if "load_id" in rows.columns
        else rows.withColumn("load_id", load_id_from_batch())
    )


def loads_in(rows: DataFrame) -> set[str]:
    """Return the distinct load IDs of the rows: one per calendar day or slice."""
    batches = rows.select(
        "load_id" if "load_id" in rows.columns else "batch_id"
    ).distinct()
    return {
        load_id
        for (load_id,) in with_load_id(batches).select("load_id").distinct().collect()
    }


def day_of(load_id: str) -> str:
    """Return the day that a slice belongs to. Other load IDs are returned unchanged."""
    return load_id.partition(".")[0]


@dataclass(frozen=True)
class TableSpec:
    """A table's name and layout.

    ``subpartitions`` are partition columns below ``load_id``. ``sorted_by`` sorts the rows in each
    file, which improves compression and enables data skipping. ``arranged`` means that the input
    is already range-partitioned within each load, so the write skips the shuffle.
    """

    name: str
    columns: Columns
    file_format: str = "parquet"
    subpartitions: Columns = field(default_factory=dict)
    sorted_by: Sequence[str] = ()
    arranged: bool = False


Outputs = Sequence[tuple[TableSpec, DataFrame]]


class Warehouse:
    """A database under one root folder. Tables are created on first access."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = (
            database or f"fleetloom_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"
        )
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION ?", [self.root]
        )
        if (
            database
            and unquote(spark.catalog.getDatabase(database).locationUri) != self.root
        ):
            raise ValueError(
                f"The database {database} belongs to another folder than {root}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> "Table":
        """Return the table, creating it if it does not exist."""
        with self._lock:
            if spec.name not in self._tables:
                name = self.qualified(spec.name)
                folder = f"{self.root}/{spec.name}"
                self._tables[spec.name] = Table(self.spark, name, folder, spec)
            return self._tables[spec.name]

    def replace(self, loads: Collection[str], outputs: Outputs) -> None:
        """Replace the same loads in several tables concurrently."""
        writes = (
            partial(self.table(spec).replace, rows, loads) for spec, rows in outputs
        )
        run_concurrently(self.spark, *writes)

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a warehouse table or view."""
        return f"`{self.database}`.`{name}`"


class Table:
    """A warehouse table with a string ``batch_id``, the columns of its spec, and ``load_id``."""

    def __init__(self, spark: SparkSession, name: str, folder: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.spec = spec
        self._partitions = {"load_id": "string", **spec.subpartitions}
        self._columns = {"batch_id": "string", **spec.columns, **self._partitions}
        if not spark.catalog.tableExists(name):
            self._create()

    def read(
        self, batch_type: str = "string", loads: Collection[str] | None = None
    ) -> DataFrame:
        """Read all or the given loads, with ``batch_id`` cast to ``batch_type``."""
        rows = self.stored(loads)
        return rows.withColumn("batch_id", col("batch_id").cast(batch_type)).drop(
            "load_id"
        )

    def stored(self, loads: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but keep the stored schema, including ``load_id``."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name)
        if loads is None:
            return rows
        load_column = col("load_id")
        load_ids = sorted(loads)
        return rows.filter(
            load_column.isin(load_ids)
            | substring_index(load_column, ".", 1).isin(load_ids)
        )

    def loads(self) -> set[str]:
        """Return the load IDs registered in the catalog."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {path.split("/")[0].removeprefix("load_id=") for (path,) in partitions}

    def write(self, rows: DataFrame) -> set[str]:
        """Overwrite the partitions present in ``rows`` and return their load IDs.

        If there is no ``load_id`` column, it is derived from ``batch_id``.
        """
        rows = with_load_id(rows)
        observation = Observation()
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._columns.items()
            )
        )
        if not self.spec.arranged:
            # Rebalance for even file sizes: small loads share a task and large ones are split.
            rows = rows.hint("rebalance", "load_id")
        metric_exprs = count("*").alias("rows"), collect_set("load_id").alias("loads")
        (
            rows.observe(observation, *metric_exprs)
            .sortWithinPartitions(*self._partitions, *self.spec.sorted_by)
            .write.insertInto(self.name, overwrite=True)
        )
        metrics = observation.get
        log.info("Wrote %d rows to %s", metrics["rows"], self.name)
        return set(metrics["loads"])

    def replace(self, rows: DataFrame, loads: Collection[str]) -> None:
        """Overwrite the given loads with ``rows``, truncating any load that receives no rows.

        A day is stored either whole or in slices, so writing one form also truncates the other.
        """
        days = set(map(day_of, loads))
        affected_loads = {
            load_id
            for load_id in self.loads()
            if {load_id, day_of(load_id)} & {*loads} or load_id in days
        }
        for load_id in affected_loads - self.write(rows):
            self._empty(load_id)

    def recreate(self) -> None:
        """Drop the table and its data, then recreate it."""
        for load_id in self.loads():
            self._empty(load_id)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._create()

    def _empty(self, load_id: str) -> None:
        nulls = ", ".join(["NULL"] * (len(self._columns) - 1))
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION (load_id = ?) SELECT {nulls} WHERE false",
            [load_id],
        )

    def _create(self) -> None:
        files.make_folder(self.spark, self.folder)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self._columns)})
                USING {self.spec.file_format}
                OPTIONS (partitionOverwriteMode 'dynamic', ignoreNullFields 'false')
                PARTITIONED BY ({", ".join(self._partitions)})
                LOCATION ?""",
            [self.folder],
        )
        # Without a persistent catalog, partitions from earlier sessions must be recovered from disk.
        if files.list_names(self.spark, self.folder):
            self.spark.catalog.recoverPartitions(self.name)
