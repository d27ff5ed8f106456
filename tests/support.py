"""Helpers for comparing query results with their SQL specifications."""

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fleetloom.sources.inputs import INPUT_TABLES
from fleetloom.specifications import with_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the specification CTEs."""
    return connect(data_dir).sql(with_ctes(query)).fetchall()


def to_multiset(df: DataFrame, *columns: Column | str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*map(to_python_values, table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
