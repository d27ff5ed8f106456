"""Exact medians for groups of any size. Spark's built-in ``median`` holds a group in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.sequence import with_window_measures, sum_before


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Return the ``lower_middle`` and ``upper_middle`` values of a non-null column for each key.

    The two are equal for an odd number of rows. ``block`` splits the value range into blocks
    that are ranked separately.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    group_sizes = histogram.groupBy(*keys).agg(F.sum("equal").alias("size"))
    ranked = with_window_measures(
        histogram, keys, [value_col], block, below=sum_before(col("equal"))
    )
    middle_values = lookup_join(ranked, group_sizes, keys).filter(
        "size BETWEEN 2 * below AND 2 * (below + equal)"
    )
    return middle_values.groupBy(*keys).agg(
        F.min(value_col).alias("lower_middle"), F.max(value_col).alias("upper_middle")
    )
