"""Helpers for multi-step jobs: shared scratch space, caching and concurrent writes."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a session that runs on one machine may leave the setting out and get a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for deciding whether to broadcast the result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return an explicit partition count, so AQE cannot coalesce a shuffle before costly work."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits for downstream parsing.

    Feed text compresses so well that a single split can take minutes to process. Inputs with
    enough partitions for at least half of the cores are returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *partition_keys)
