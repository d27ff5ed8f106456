"""Versioned Parquet tables with atomic commits, safe to rewrite from their own rows.

Overwriting a folder that a job also reads can lose data if the job fails mid-write. Instead,
each change is written to a new version folder and then committed::

    <path>/v00000001/part=2023-11-05/    superseded
    <path>/v00000001/part=2023-11-06/    current
    <path>/v00000002/part=2023-11-05/    current, once v00000002/_current.json exists

A version contains only the partitions it overwrote or appended to. Its manifest, written last,
lists the locations of all current data. A table supports one writer at a time.
"""

import json
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod

from fleetloom.functions.clock import local_date
from fleetloom.runtime import cached
from fleetloom.schemas import Columns, to_ddl, create_empty_df
from fleetloom.sources import files

_POINTER_FILE = "_current.json"


def day_partition(timestamp_column: str) -> Column:
    """Partition by the local date of a timestamp column."""
    return local_date(timestamp_column)


def id_range_partition(
    id_column: str, ids_per_range: int = 2**13, num_partitions: int = 4_096
) -> Column:
    """Map ID ranges to a bounded number of partitions, co-locating IDs issued close in time."""
    return pmod(floor(col(id_column) / ids_per_range), lit(num_partitions))


def hash_partition(column: str, num_partitions: int = 8) -> Column:
    """Hash into a fixed number of partitions, for keys with no useful ordering."""
    return pmod(F.hash(column), lit(num_partitions))


class VersionedTable:
    """A table whose partitions are replaced together in one atomic commit.

    ``part`` derives a row's partition, a date or a small number, from its key columns. Rows are
    rebalanced into evenly sized files unless the caller passes ``arranged=True``.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Columns, part: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self._part = coalesce(part.cast("string"), lit("none")).alias("part")
        if self._current().get("columns", columns) != columns:
            raise ValueError(f"{self.path} holds a table with other columns")

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data folders, optionally limited to the given partitions."""
        return [
            f"{self.path}/{version}/part={partition}"
            for partition, versions in self._current().get("parts", {}).items()
            if partitions is None or partition in partitions
            for version in versions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions. Later commits do not affect it."""
        if not (folders := self.folders(partitions)):
            return create_empty_df(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*folders)

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partitions that the rows belong to."""
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions share a task and large ones are split."""
        return (
            df.select(*self.columns, self._part).hint("rebalance", "part").drop("part")
        )

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._current()

    def notes(self) -> dict:
        """Return the commit metadata that the writer stored to track its progress."""
        return self._current().get("notes", {})

    def commit(self, df: DataFrame, *, arranged: bool = False, **notes: object) -> None:
        """Overwrite the partitions present in ``df`` and update ``notes`` in the same commit."""
        self._commit(df if arranged else self.arrange(df), notes, keep=False)

    def append(self, df: DataFrame, *, arranged: bool = False, **notes: object) -> None:
        """Append the rows as new files, without reading or rewriting existing data."""
        self._commit(df if arranged else self.arrange(df), notes, keep=True)

    def _commit(self, df: DataFrame, notes: dict, keep: bool) -> None:
        old_manifest = self._current()
        version = (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"
        )
        output_df = df.select(*self.columns, self._part)
        output_df.write.partitionBy("part").parquet(f"{self.path}/{version}")
        partitions = old_manifest.get("parts", {})
        for partition in self._parts_in(version):
            partitions[partition] = (
                [*partitions.get(partition, []), version] if keep else [version]
            )
        new_manifest = {
            "version": version,
            "columns": self.columns,
            "parts": partitions,
            "notes": old_manifest.get("notes", {}) | notes,
        }
        files.publish_text(
            self.spark,
            f"{self.path}/{version}/{_POINTER_FILE}",
            json.dumps(new_manifest),
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        *,
        arranged: bool = False,
        **notes: object,
    ) -> set[str]:
        """Overwrite the affected partitions with ``combine(existing rows + changes)``.

        Returns the affected partitions.
        """
        with cached(changes.select(*self.columns)) as cached_changes:
            if partitions := self.parts_of(cached_changes):
                self.commit(
                    combine(self.read(partitions).unionByName(cached_changes)),
                    arranged=arranged,
                    **notes,
                )
        return partitions

    def superseded(self) -> list[str]:
        """Return the folders that are no longer referenced, for a retention job to delete."""
        manifest = self._current()
        partitions = manifest.get("parts", {})
        folders = []
        for version in self._versions():
            if any(version in versions for versions in partitions.values()):
                stale = (
                    partition
                    for partition in self._parts_in(version)
                    if version not in partitions[partition]
                )
                folders += [
                    f"{self.path}/{version}/part={partition}" for partition in stale
                ]
            elif version < manifest.get("version", ""):
                folders.append(f"{self.path}/{version}")
        return folders

    def _versions(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("v")
        ]

    def _parts_in(self, version: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{version}")
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _current(self) -> dict:
        for version in reversed(self._versions()):
            if files.exists(
                self.spark, manifest_path := f"{self.path}/{version}/{_POINTER_FILE}"
            ):
                return json.loads(files.read_text(self.spark, manifest_path))
        return {}
