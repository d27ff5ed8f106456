"""Street network analytics based on bus positions binned into a spatial grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    pmod,
    unix_micros,
)

from fleetloom.analytics.points import (
    has_plausible_speed,
    located_points,
    with_previous,
)
from fleetloom.functions.clock import MICROS_PER_SECOND, day_type
from fleetloom.functions.geo import grid_cell
from fleetloom.operators.components import connected_components
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.medians import compute_median_bounds
from fleetloom.operators.sequence import counter_block
from fleetloom.operators.shortest_paths import shortest_paths
from fleetloom.runtime import checkpoint_to_scratch, run_concurrently

CELL = ["cell_y", "cell_x"]

# Graph operators identify each cell by a single node ID. Moving one cell north adds _ROW_STRIDE.
_ROW_STRIDE = 2**24
_TILE_SIDE = 256


def _node_id(prefix: str = "") -> Column:
    """Encode a grid cell as a node ID that preserves (cell_y, cell_x) sort order."""
    return (
        col(f"{prefix}cell_y").cast("bigint") * _ROW_STRIDE
        + col(f"{prefix}cell_x")
        + _ROW_STRIDE // 2
    )


def _node_to_cell(node: Column) -> tuple[Column, Column]:
    return floor(node / _ROW_STRIDE).cast("int"), (
        pmod(node, lit(_ROW_STRIDE)) - _ROW_STRIDE // 2
    ).cast("int")


def _node_to_tile(node: Column) -> Column:
    """Map a node to a square tile. With at most eight edges per cell, a tile fits in one task."""
    cell_y, cell_x = _node_to_cell(node)
    return floor(cell_y / _TILE_SIDE) * _ROW_STRIDE + floor(cell_x / _TILE_SIDE)


def _speeds_by_cell(breadcrumbs: DataFrame, cells_per_degree: int) -> DataFrame:
    points = located_points(breadcrumbs, "speed").filter(has_plausible_speed())
    return points.withColumns(grid_cell(cells_per_degree))


def compute_speed_grid(
    breadcrumbs: DataFrame, cells_per_degree: int = 1_000
) -> DataFrame:
    """Compute point and trip counts, mean speed and exact median speed per cell and day type."""
    group_keys = [*CELL, "day_class"]
    points = _speeds_by_cell(breadcrumbs, cells_per_degree)
    points = points.withColumn("day_class", day_type("tstamp"))
    cell_stats = points.groupBy(*group_keys).agg(
        count("*").alias("points"),
        count_distinct("trip_id").alias("trips"),
        avg("speed").alias("mean_speed"),
    )
    medians = compute_median_bounds(points, group_keys, "speed", floor("speed")).select(
        *group_keys,
        ((col("lower_middle") + col("upper_middle")) / 2).alias("median_speed"),
    )
    return cell_stats.join(medians, group_keys, "left")


def find_slow_zones(
    breadcrumbs: DataFrame,
    cells_per_degree: int = 1_000,
    min_points: int = 5,
    threshold_mph: float = 12,
) -> DataFrame:
    """Assign each slow cell to a zone of adjacent slow cells, identified by its minimum cell."""
    cells = _speeds_by_cell(breadcrumbs, cells_per_degree).groupBy(*CELL)
    cells = cells.agg(count("*").alias("points"), avg("speed").alias("mean_speed"))
    is_slow = (col("points") >= min_points) & (col("mean_speed") < threshold_mph)
    slow_cells = checkpoint_to_scratch(
        cells.filter(is_slow).withColumn("node", _node_id()), "slow-cells"
    )

    # Include a self-loop so an isolated cell forms its own zone. Edges are undirected, so only
    # the four neighbours with higher node IDs are needed.
    neighbour_ids = array(
        *(
            col("node") + offset
            for offset in (0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        )
    )
    candidate_edges = slow_cells.select(
        col("node").alias("src"), explode(neighbour_ids).alias("dst")
    )
    edges = candidate_edges.join(
        slow_cells.select(col("node").alias("dst")), "dst", "left_semi"
    )

    members = slow_cells.join(connected_components(edges), "node")
    zone_y, zone_x = _node_to_cell(F.min("node"))
    zones = members.groupBy("component").agg(
        zone_y.alias("zone_y"),
        zone_x.alias("zone_x"),
        count("*").alias("zone_cells"),
        F.sum("points").alias("zone_points"),
    )
    return lookup_join(members.select(*CELL, "component"), zones, ["component"]).drop(
        "component"
    )


def travel_times_from_hub(
    breadcrumbs: DataFrame, cells_per_degree: int = 200
) -> DataFrame:
    """Compute shortest travel times from the cell with the most points to all reachable cells."""
    points = located_points(breadcrumbs).withColumns(grid_cell(cells_per_degree))
    point_counts = points.groupBy(_node_id().alias("node")).count()
    edges, hub = run_concurrently(
        breadcrumbs.sparkSession,
        lambda: checkpoint_to_scratch(_build_edges(points), "links"),
        lambda: checkpoint_to_scratch(
            point_counts.orderBy(desc("count"), "node").limit(1), "hub"
        ),
    )
    cell_y, cell_x = _node_to_cell(col("node"))
    return shortest_paths(edges, hub, _node_to_tile).select(
        cell_y.alias("cell_y"),
        cell_x.alias("cell_x"),
        (col("cost") / MICROS_PER_SECOND).alias("travel_s"),
    )


def _build_edges(points: DataFrame) -> DataFrame:
    """Build edges between adjacent cells, weighted by the median time between cell entries."""
    track = points.select("trip_id", "tstamp", _node_id().alias("node"))
    cell_entries = with_previous(track, "node").filter(
        "node IS DISTINCT FROM previous_node"
    )
    is_adjacent = F.abs(col("node") - col("previous_node")).isin(
        1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1
    )
    transitions = with_previous(cell_entries.select(*track.columns), "node").filter(
        is_adjacent
    )
    transition_times = transitions.select(
        col("previous_node").alias("src"),
        col("node").alias("dst"),
        (unix_micros("tstamp") - unix_micros("previous_tstamp")).alias("cost"),
    )
    cost_bucket = counter_block(col("cost"), MICROS_PER_SECOND)
    medians = compute_median_bounds(
        transition_times, ["src", "dst"], "cost", cost_bucket
    )
    return medians.select("src", "dst", col("lower_middle").alias("cost"))
