"""A warehouse that assigns sequential row ids to support deduplication across batches.

A standard warehouse overwrites a day on each load, and stores a reading sent on two days twice.
Here BreadCrumb, Trip and Stop are history tables instead: each batch is appended once, with
sequential ids, and :meth:`NumberedWarehouse.uniquify` keeps the latest row per natural key.
Any job that loads complete daily batches can write to it. All other tables behave as usual.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetloom.plans.history import LAYOUTS, NumberedHistory
from fleetloom.runtime import run_concurrently
from fleetloom.sources.warehouse import Table, TableSpec, Warehouse, load_id_from_batch


class NumberedTable:
    """A history table exposed as a catalog view that always points to its current files."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = warehouse.qualified(name)
        self.history = NumberedHistory(
            self.spark, f"{warehouse.root}/{name}", LAYOUTS[name]
        )
        if not self.spark.catalog.tableExists(self.name):
            self._publish()

    def read(
        self, batch_type: str = "string", loads: Collection[str] | None = None
    ) -> DataFrame:
        """Return the current rows with their ``id``, optionally filtered to the days in ``loads``."""
        df = self.history.read()
        if loads is not None:
            df = df.filter(load_id_from_batch().isin(sorted(loads)))
        return df.withColumn("batch_id", col("batch_id").cast(batch_type))

    def replace(self, df: DataFrame, loads: Collection[str]) -> None:
        """Append new batches. Ids are immutable, so existing batches are left unchanged."""
        self.history.append(df)
        self._publish()

    def uniquify(self) -> None:
        """Deduplicate by natural key, keeping the row with the highest id."""
        self.history.uniquify()
        self._publish()

    def _publish(self) -> None:
        table = self.history.table
        if folders := [
            folder.removeprefix(f"{table.path}/") for folder in table.folders()
        ]:
            path_glob = f"{table.path}/{{{','.join(folders)}}}".replace("`", "``")
            query = f"SELECT {', '.join(table.columns)} FROM parquet.`{path_glob}`"
        else:
            null_columns = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in table.columns.items()
            )
            query = f"SELECT {', '.join(null_columns)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")


class NumberedWarehouse(Warehouse):
    """A warehouse in which BreadCrumb, Trip and Stop are history tables with sequential ids."""

    def table(self, spec: TableSpec) -> Table | NumberedTable:
        """Return the table, creating it if it does not exist."""
        return (
            NumberedTable(self, spec.name)
            if spec.name in LAYOUTS
            else super().table(spec)
        )

    def uniquify(self) -> None:
        """Deduplicate all three history tables. Each table is updated atomically."""
        run_concurrently(
            self.spark, *(NumberedTable(self, name).uniquify for name in LAYOUTS)
        )
