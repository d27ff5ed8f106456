"""Optimizer barriers that prevent expensive recomputation.

Spark applies predicate pushdown and column pruning regardless of cost: a filter on a parsed column
duplicates the parsing expression, and two uses of a DataFrame each get their own scan and shuffle.
Nothing is pushed through a generator, so these helpers add one that yields each row exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, least, struct


def parse_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a barrier so that filters on it do not recompute it."""
    return df.withColumn(name, explode(array(expr)))


def shared(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Add a barrier so that all uses of ``df`` in a query reuse one shuffle, without caching.

    Rows are unchanged, and Spark retains any known partitioning by ``partition_columns``.
    """
    other_columns = (name for name in df.columns if name not in partition_columns)
    return df.select(*partition_columns, inline(array(struct(*other_columns))))


def isolate_codegen(expr: Column) -> Column:
    """Return an equivalent expression that a projection evaluates in its own generated method.

    The JVM does not JIT-compile very long methods. If an expression occurs twice, Spark's
    subexpression elimination moves it out of the stage's main method and evaluates it only once.
    """
    return least(expr, expr)
