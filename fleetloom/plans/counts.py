"""Row counts of loaded data, for run summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fleetloom.operators.keyed import lookup_join
from fleetloom.plans import tables
from fleetloom.quality import breadcrumbs, stops
from fleetloom.sources.warehouse import TableSpec, Warehouse, loads_in


def count_by_batch(batches: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Count the rows of each named DataFrame per batch, returning 0 where there are none.

    A pre-aggregated DataFrame can supply a ``count`` column, which is summed instead.
    """
    unioned = batches.select("batch_id")
    for name, df in named_dfs.items():
        weight = col("count") if "count" in df.columns else lit(1)
        weighted = df.select("batch_id", weight.alias(name))
        unioned = unioned.unionByName(weighted, allowMissingColumns=True)
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in named_dfs)
    return unioned.groupBy("batch_id").agg(*totals)


def count_daily_rows(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Count the records received and the rows in the three tables and the view, per daily batch."""
    days = loads_in(batches)

    def read_table(spec: TableSpec) -> DataFrame:
        return warehouse.table(spec).read("date", days)

    reports_per_trip = warehouse.table(tables.STOP).read().groupBy("trip_id").count()
    received = col("checked")
    return count_by_batch(
        batches,
        raw_breadcrumbs=_counts_for_rule(
            read_table(tables.BREADCRUMB_REPORT), breadcrumbs.RULES[0], received
        ),
        raw_stops=_counts_for_rule(
            read_table(tables.STOP_REPORT), stops.RULES[0], received
        ),
        breadcrumb_rows=read_table(tables.BREADCRUMB),
        trip_rows=read_table(tables.TRIP),
        stop_rows=read_table(tables.STOP),
        fixed_trip_rows=lookup_join(
            read_table(tables.TRIP), reports_per_trip, ["trip_id"], "inner"
        ),
    )


def count_rows_by_file(warehouse: Warehouse) -> DataFrame:
    """Count total records, clean records, and BreadCrumb and Trip rows per loaded feed file."""
    file_loads = warehouse.table(tables.FEED_FILES).loads()

    def read_table(spec: TableSpec) -> DataFrame:
        return warehouse.table(spec).read(loads=file_loads)

    report = read_table(tables.BREADCRUMB_REPORT)
    checked = col("checked")
    return count_by_batch(
        read_table(tables.FEED_FILES),
        records=_counts_for_rule(report, breadcrumbs.RULES[0], checked),
        clean_records=_counts_for_rule(
            report, breadcrumbs.RULES[-1], checked - col("failed")
        ),
        breadcrumb_rows=read_table(tables.BREADCRUMB),
        trip_rows=read_table(tables.TRIP),
    )


def _counts_for_rule(report: DataFrame, rule: str, record_count: Column) -> DataFrame:
    return report.filter(col("rule") == rule).withColumn("count", record_count)
