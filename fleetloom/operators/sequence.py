"""Skew-resistant window calculations over groups of any size.

A plain window sends a whole group to one task, and a placeholder trip or a trunk route can hold
a large share of all rows. These operators split each group into *blocks* along its sort order.
Windows then run within a block, or over one summary row per block, and give exactly the same
results as a window over the whole group.

A block expression must be non-decreasing in the sort order, such as the hour of a timestamp.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    first,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from fleetloom.operators.barriers import shared

ROWS_PER_BLOCK = 65_536


def counter_block(counter: Column, size: int = ROWS_PER_BLOCK) -> Column:
    """Bucket an integer column into blocks of at most ``size`` distinct values."""
    return counter - pmod(counter, lit(size))


@dataclass(frozen=True)
class WindowMeasure:
    """A measure computed over the rows preceding each row.

    ``summarise`` aggregates a block to one value, given the values and their sort keys. ``before``
    is the window function applied to both block summaries and rows, unless ``in_block``
    overrides it for the rows.
    """

    value: Column
    summarise: Callable[[Column, Column], Column]
    before: Callable[[Column, WindowSpec], Column]
    in_block: Callable[[Column, WindowSpec], Column] | None = None


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(column: str) -> WindowMeasure:
    """Return a measure for the column's value in the previous row; null for the first row."""
    return WindowMeasure(
        col(column), max_by, lambda values, window: lag(values).over(window)
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        lambda values, _: F.sum(values),
        lambda values, window: coalesce(
            F.sum(values).over(_preceding_rows(window)), lit(0)
        ),
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null value in preceding rows; null if there is none."""
    return WindowMeasure(
        value,
        lambda values, _: F.max(values),
        lambda values, window: F.max(values).over(_preceding_rows(window)),
    )


def group_total(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the whole group, read from each block's seed row."""
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowMeasure(
        value,
        lambda values, _: F.sum(values),
        lambda values, window: F.sum(values).over(window.rowsBetween(*unbounded_frame)),
        lambda values, window: first(values).over(_preceding_rows(window)),
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over the preceding rows in each row's group.

    The ``order_by`` columns must be non-null and jointly unique within a group. Every block gets
    a temporary leading seed row that summarises all earlier blocks.
    """
    group_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    blocked_df = df.withColumns(
        {"_block": block, **{n: m.value for n, m in measures.items()}}
    )
    seed_rows = (
        blocked_df.groupBy(*keys, "_block")
        .agg(
            *(
                m.summarise(col(name), sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        .withColumns(
            {name: m.before(col(name), group_window) for name, m in measures.items()}
        )
    )
    return (
        blocked_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                n: (m.in_block or m.before)(col(n), block_window)
                for n, m in measures.items()
            }
        )
        .filter(col(order_by[0]).isNotNull())
        .drop("_block")
    )


def _repartition_by_block(
    df: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Repartition by group and block, unless ``df`` is already partitioned that way.

    Their hash, ``_piece``, is used for partitioning, sorting and joining. The key and block
    columns resolve hash collisions.
    """
    if "_piece" in df.columns:
        return df
    hashed = df.withColumn("_block", block).withColumn(
        "_piece", xxhash64(*keys, "_block")
    )
    return shared(hashed.repartition("_piece"), "_piece")


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    *,
    value: str,
    clock: Column,
    among: Column,
    flag: str,
) -> DataFrame:
    """Flag every row whose ``value`` duplicates that of an earlier row in its group.

    Only rows that satisfy ``among`` are compared. Duplicates are first detected within each block,
    so a heavily repeated value stays spread across tasks. ``clock`` is a non-null number that is
    equal for equal values. A value's first occurrence in a block is compared across blocks only
    if its clock overlaps with other blocks. Any such clock gives exact results; one that tends
    to increase with ``order_by`` is cheaper.

    The result stays partitioned by block and keeps ``_piece`` and ``_block``, so
    :func:`flag_non_monotonic` can reuse the partitioning for the same keys and blocks.
    """
    blocked_df = _repartition_by_block(df, keys, block).withColumn(
        "_among", among.eqNullSafe(True)
    )
    # Put the hash first in the sort key, so that sorting rarely has to compare the values.
    dedup_keys = ["_hash", *keys, value]
    block_dedup_keys = [*dedup_keys, "_block", "_among"]
    block_window = Window.partitionBy("_piece").orderBy(*block_dedup_keys, order_by)
    matches_previous = (
        lag(struct(*block_dedup_keys))
        .over(block_window)
        .eqNullSafe(struct(*block_dedup_keys))
    )
    numbered = blocked_df.withColumn("_hash", xxhash64(*keys, value)).withColumns(
        {
            "_place": row_number().over(block_window),
            flag: col("_among") & matches_previous,
        }
    )

    overlaps = _find_overlapping_blocks(blocked_df.filter("_among"), keys, clock)
    first_occurrences = numbered.filter(col("_among") & ~col(flag)).join(
        overlaps, "_piece"
    )
    cross_block_duplicates = (
        first_occurrences.filter(
            (clock <= col("_earlier_high")) | (clock >= col("_later_low"))
        )
        .select(*dedup_keys, order_by, "_piece", "_place")
        .repartition("_hash")
        .withColumn(
            "_copy",
            row_number().over(Window.partitionBy(*dedup_keys).orderBy(order_by)),
        )
        .filter("_copy > 1")
        .groupBy("_piece")
        .agg(collect_list("_place").alias("_late"))
    )
    is_cross_block_duplicate = array_contains("_late", col("_place")).eqNullSafe(True)
    flagged = numbered.join(cross_block_duplicates, "_piece", "left").withColumn(
        flag, col(flag) | is_cross_block_duplicate
    )
    return flagged.drop("_among", "_hash", "_place", "_late")


def _find_overlapping_blocks(
    blocked_df: DataFrame, keys: Sequence[str], clock: Column
) -> DataFrame:
    """Return the blocks whose clock range overlaps or is out of order with others in the group.

    Each comes with the maximum clock of earlier blocks and the minimum clock of later ones.
    """
    group_window = Window.partitionBy(*keys)
    earlier_blocks, later_blocks = (
        _preceding_rows(group_window.orderBy(direction("_block")))
        for direction in (asc, desc)
    )
    return (
        blocked_df.groupBy("_piece", *keys, "_block")
        .agg(F.min(clock).alias("low"), F.max(clock).alias("high"))
        .withColumns(
            {
                "before": F.max("high").over(earlier_blocks),
                "after": F.min("low").over(later_blocks),
            }
        )
        .filter("low <= before OR high >= after")
        .groupBy("_piece")
        .agg(F.max("before").alias("_earlier_high"), F.min("after").alias("_later_low"))
    )


def flag_non_monotonic(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    *,
    value: str,
    among: Column,
    flag: str,
) -> DataFrame:
    """Flag all rows of any group in which ``value`` is ever null or decreases along ``order_by``.

    Only rows that satisfy ``among`` are compared. The rows are shuffled once, by group and block.
    The flag is joined back on the same partitioning, so that join has no hot key either.
    """
    block_keys = [*keys, "_block"]
    blocked_df = _repartition_by_block(df, keys, block)
    block_window = Window.partitionBy("_piece", *block_keys).orderBy(order_by)
    group_window = Window.partitionBy(*keys)
    current = col(value)
    decreases_across_blocks = col("low") < lag("high").over(
        group_window.orderBy("_block")
    )
    flagged_blocks = (
        blocked_df.filter(among)
        .withColumn(
            "falls", current.isNull() | (current < lag(current).over(block_window))
        )
        .groupBy("_piece", *block_keys)
        .agg(
            bool_or("falls").alias("falls"),
            F.min(current).alias("low"),
            F.max(current).alias("high"),
        )
        .withColumn("falls", col("falls") | decreases_across_blocks)
        .withColumn(flag, bool_or("falls").over(group_window))
        .filter(flag)
        .groupBy("_piece")
        .agg(collect_list(struct(*block_keys)).alias(flag))
    )
    is_flagged = array_contains(flag, struct(*block_keys)).eqNullSafe(True)
    return (
        blocked_df.join(flagged_blocks, "_piece", "left")
        .withColumn(flag, is_flagged)
        .drop("_piece", "_block")
    )
