"""Shortest paths in a graph that is partitioned into tiles of bounded size.

Each iteration runs Dijkstra's algorithm separately on every tile with pending nodes. Paths that
cross a tile boundary continue in the next iteration. The number of iterations therefore depends
on how many tiles a path crosses, not on its number of links.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from fleetloom.runtime import register_pickle_by_value, checkpoint_to_scratch

register_pickle_by_value(__name__)


def shortest_paths(
    links: DataFrame, sources: DataFrame, node_to_tile: Callable[[Column], Column]
) -> DataFrame:
    """Return the minimum total ``cost`` of every ``node`` reachable from the source nodes.

    ``links`` has the bigint columns ``src``, ``dst`` and a non-negative ``cost``. It is read once
    per iteration. ``node_to_tile`` maps a node to its tile.
    """
    tiled_links = links.withColumn("tile", node_to_tile(col("src")))
    best_costs = sources.selectExpr("node", "0L AS cost", "true AS pending")
    while True:
        frontier = best_costs.where("pending").select(
            "node", "cost", node_to_tile(col("node")).alias("tile")
        )
        reached = (
            frontier.groupBy("tile")
            .cogroup(tiled_links.join(frontier, "tile", "left_semi").groupBy("tile"))
            .applyInPandas(_search_tile, "node bigint, cost bigint, tile bigint")
            .select(
                "node",
                "cost",
                (node_to_tile(col("node")) != col("tile")).alias("pending"),
            )
        )
        # Ties keep the settled row, so a node is pending only if its cost decreased.
        candidates = best_costs.withColumn("pending", lit(False)).unionByName(reached)
        min_costs = candidates.groupBy("node").agg(
            F.min(struct("cost", "pending")).alias("best")
        )
        best_costs = checkpoint_to_scratch(min_costs.select("node", "best.*"), "paths")
        if best_costs.where("pending").isEmpty():
            return best_costs.drop("pending")


def _search_tile(
    tile: tuple, entries: pd.DataFrame, links: pd.DataFrame
) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for src, dst, cost in links[["src", "dst", "cost"]].to_numpy().tolist():
        adjacency[src].append((dst, cost))
    best_costs = dict(entries[["node", "cost"]].to_numpy().tolist())
    queue = sorted((cost, node) for node, cost in best_costs.items())
    while queue:
        cost, node = heapq.heappop(queue)
        if cost > best_costs[node]:
            continue
        for neighbour, link_cost in adjacency[node]:
            if cost + link_cost < best_costs.get(neighbour, math.inf):
                best_costs[neighbour] = cost + link_cost
                heapq.heappush(queue, (cost + link_cost, neighbour))
    return pd.DataFrame(
        {"node": list(best_costs), "cost": list(best_costs.values()), "tile": tile[0]}
    )
