"""Skew-resistant deduplication, aggregation and lookup joins by key."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, pmod, struct, when, xxhash64

_NUM_SALTS = 4_096
_SAMPLE_ONE_IN = 1_024
_HOT_KEY_SAMPLE_THRESHOLD = 8
_MAX_HOT_KEYS = 4_096


def any_null(columns: Sequence[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return reduce(operator.or_, (col(name).isNull() for name in columns))


def aggregate_by_key_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an aggregation by ``keys`` and leave the result range-partitioned by them.

    The result can be written by its leading key without a second shuffle. Range partitioning
    would send all rows of a hot key to one task, so hot keys use regular map-side partial
    aggregation instead. They are detected eagerly, in a sample drawn by hashing the ``order_by``
    columns; the sample affects only which path a key takes. ``df`` is read several times, so
    materialise or cache it.
    """
    key_hash = xxhash64(*keys)
    sample = df.filter(pmod(xxhash64(*order_by), lit(_SAMPLE_ONE_IN)) == 0)
    hot_key_counts = (
        sample.groupBy(key_hash)
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    hot_hashes = [
        value for value, _ in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return aggregate(df.repartitionByRange(*keys))
    range_partitioned = df.filter(~key_hash.isin(hot_hashes)).repartitionByRange(*keys)
    return aggregate(range_partitioned).unionByName(
        aggregate(df.filter(key_hash.isin(hot_hashes)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key, plus any ``extra_aggs`` over the key's rows.

    This is an aggregation, so each task sends at most one row per key into the shuffle.
    """
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    payload = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(payload, sort_key).alias("_row"), *extra_aggs)
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return latest.select(*columns, *latest.columns[len(keys) + 1 :])


def deduplicate_non_null_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
    part: Column | None = None,
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, but keep every row with a null in its key.

    If ``part`` is given, it must be determined by the key. The result is then range-partitioned
    by ``part`` and key, as in :func:`aggregate_by_key_range`.
    """
    keyed_df = df.withColumn("_apart", when(any_null(keys), struct(*order_by)))
    if part is None:
        return latest_per_key(keyed_df, [*keys, "_apart"], order_by, *extra_aggs).drop(
            "_apart"
        )
    with_partition = keyed_df.withColumn("_part", part)
    group_keys = ["_part", *keys, "_apart"]
    latest = aggregate_by_key_range(
        with_partition,
        group_keys,
        order_by,
        lambda subset: latest_per_key(subset, group_keys, order_by, *extra_aggs),
    )
    return latest.drop("_part", "_apart")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    The lookup table may be of any size: Spark broadcasts it only if it measures it as small, and
    otherwise splits skewed partitions. Skew-join optimisation requires both sides to be shuffled
    for that join, which a plain equality on the keys of a just-aggregated table would prevent.
    The null-safe comparison guarantees both shuffles.
    """
    renamed_lookup = lookup_df.withColumnsRenamed(
        {key: f"_other_{key}" for key in keys}
    )
    join_conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return df.join(renamed_lookup, join_conditions, how).drop(
        *(f"_other_{key}" for key in keys)
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Run a salted :func:`lookup_join`, spreading hot keys regardless of their size in bytes.

    ``salt_by`` should have high cardinality within hot keys and low cardinality within others,
    since a lookup row is replicated for every salt that occurs with its key. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    salted_lookup = lookup_join(
        salted.select(*keys, "_salt").distinct(), lookup_df, keys, "inner"
    )
    return lookup_join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add per-key sums, minima or maxima to every row, even if all rows share one key.

    Each aggregate is a pair of an aggregate function and its input column. ``salt_by`` names a
    high-cardinality column used to spread each key's rows across partitions.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    partial_aggs = (
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_func(name).over(key_window)
        for name, (agg_func, _) in aggregates.items()
    }
    salted_lookup = (
        salted.groupBy(key, "_salt").agg(*partial_aggs).withColumns(final_aggs)
    )
    return lookup_join(salted, salted_lookup, [key, "_salt"]).drop("_salt")
