"""Spatial proximity join, implemented as an equi-join on grid cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)

from fleetloom.functions.clock import MICROS_PER_SECOND, seconds_between
from fleetloom.functions.geo import great_circle_m, to_ecef
from fleetloom.operators.keyed import lookup_join

# Cell width in units of the search radius. Wider cells mean less row replication, but more
# candidate pairs to check.
_CELL_WIDTH = 6
_CELL_DURATION = 2
_SEARCH_RADIUS_FACTOR = 1.001


def proximity_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    radius_m: float,
    max_seconds: float | None = None,
    cell_rows: int | None = None,
) -> DataFrame:
    """Return all pairs of rows with equal keys that are within ``radius_m`` of each other.

    If given, ``max_seconds`` also limits the difference in ``tstamp``. The non-key columns of
    ``other_df`` get the prefix ``other_``, and ``distance_m`` is added. Each row of ``df`` is
    assigned to one cell, while rows of ``other_df`` are replicated to every cell in range, so each
    pair is found exactly once and only nearby rows are compared. A cell with more than
    ``cell_rows`` rows, such as a busy terminus, is salted into buckets of about that size.
    """

    def scale_coordinates(prefix: str) -> dict[str, Column]:
        scaled = {
            f"_{name}": axis / radius_m for name, axis in zip("xyz", to_ecef(prefix))
        }
        if max_seconds is not None:
            scaled["_time"] = unix_micros(f"{prefix}tstamp") / (
                max_seconds * MICROS_PER_SECOND
            )
        return scaled

    def to_cell_index(name: str, coordinate: Column) -> Column:
        return floor(coordinate / (_CELL_DURATION if name == "_time" else _CELL_WIDTH))

    cell_columns = {
        name: to_cell_index(name, axis) for name, axis in scale_coordinates("").items()
    }
    renames = {name: f"other_{name}" for name in other_df.columns if name not in keys}
    replicated = other_df.withColumnsRenamed(renames).withColumns(
        scale_coordinates("other_")
    )
    for name in cell_columns:
        cells_in_range = sequence(
            to_cell_index(name, col(name) - _SEARCH_RADIUS_FACTOR),
            to_cell_index(name, col(name) + _SEARCH_RADIUS_FACTOR),
        )
        replicated = replicated.withColumn(name, explode(cells_in_range))

    indexed = df.withColumns(cell_columns)
    join_keys = [*keys, *cell_columns]
    if cell_rows:
        salt_counts = indexed.groupBy(*join_keys).agg(
            ceil(count("*") / cell_rows).alias("_shares")
        )
        row_salt = pmod(xxhash64(*df.columns), col("_shares"))
        all_salts = explode(sequence(lit(0), col("_shares") - 1))
        indexed = lookup_join(indexed, salt_counts, join_keys, "inner").withColumn(
            "_shares", row_salt
        )
        replicated = lookup_join(
            replicated, salt_counts, join_keys, "inner"
        ).withColumn("_shares", all_salts)
        join_keys.append("_shares")

    pairs = indexed.join(replicated, join_keys).drop(*cell_columns, "_shares")
    if max_seconds is not None:
        pairs = pairs.filter(
            F.abs(seconds_between("other_tstamp", "tstamp")) <= max_seconds
        )
    with_distance = pairs.withColumn("distance_m", great_circle_m("other_"))
    return with_distance.filter(col("distance_m") <= radius_m)
