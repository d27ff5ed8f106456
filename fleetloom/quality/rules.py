"""Validation helpers shared by both feeds: arrival order, rule evaluation and report rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when
from pyspark.sql.types import DecimalType

# Each origin's arrival range fits every positive bigint seq, and some negative ones.
_ORIGIN_MULTIPLIER = 10**19
_SEQ_OFFSET = _ORIGIN_MULTIPLIER - 2**63


def with_arrival_order(raw_df: DataFrame) -> DataFrame:
    """Add ``arrival``, a numeric sort key for the records of a batch.

    Records are ordered by ``seq``. If a batch spans several responses or topic partitions, the
    optional ``origin`` column numbers them and takes precedence.
    """
    if "origin" not in raw_df.columns:
        return raw_df.withColumns(
            {"origin": lit(None).cast("bigint"), "arrival": col("seq")}
        )
    return raw_df.withColumn("arrival", expr(f"origin * {_ORIGIN_MULTIPLIER} + seq"))


def unpack_arrival(df: DataFrame) -> list[Column]:
    """Decode ``arrival`` back into its ``origin`` and ``seq`` columns."""
    if not isinstance(df.schema["arrival"].dataType, DecimalType):
        return [expr("bigint(NULL) AS origin"), expr("arrival AS seq")]
    seq_sql = f"pmod(arrival + {_SEQ_OFFSET}, {_ORIGIN_MULTIPLIER}) - {_SEQ_OFFSET}"
    return [
        expr(f"(arrival - ({seq_sql})) DIV {_ORIGIN_MULTIPLIER} AS origin"),
        expr(f"bigint({seq_sql}) AS seq"),
    ]


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is false or null, or null if all pass."""
    failures = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    return coalesce(*failures)


def build_report_row(rule: str, checked_count: Column, failed_count: Column) -> Column:
    """Build one row of a quality report as a struct."""
    return struct(
        lit(rule).alias("rule"),
        checked_count.alias("checked"),
        failed_count.alias("failed"),
    )


def build_funnel_rows(record_count: Column, rules: Iterable[str]) -> list[Column]:
    """Build report rows for sequential rules, each checking the records that passed so far.

    Expects one column per rule, named after it, with the number of records that it rejected.
    """
    report_rows = []
    for rule in rules:
        report_rows.append(build_report_row(rule, record_count, col(rule)))
        record_count = record_count - col(rule)
    return report_rows
