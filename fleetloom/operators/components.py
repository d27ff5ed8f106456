"""Connected components by iterative graph contraction.

Each task contracts its edges to one leader per local component. Leaders that share a node then
form a smaller graph, which is contracted recursively. Leaders are chosen by hash, so the graph
shrinks geometrically even if it is one long chain.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from fleetloom.operators.keyed import lookup_join
from fleetloom.runtime import register_pickle_by_value, checkpoint_to_scratch

register_pickle_by_value(__name__)

_MAX_EDGES_IN_MEMORY = 2_000_000
# A graph with at most this many edges is finished in a single task to avoid further shuffles.
_LAST_EDGES = 100_000


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return ``node`` and ``component`` for every node of an undirected graph.

    ``edges`` has the bigint columns ``src`` and ``dst``. A component's ID is an arbitrary one of
    its nodes.
    """
    bidirectional_edges = edges.selectExpr(
        "inline(array(struct(src, dst), named_struct('src', dst, 'dst', src)))"
    )
    local_roots = bidirectional_edges.hint("rebalance", "src").mapInPandas(
        partial(_contract_partition, seed=level), "node bigint, leader bigint"
    )
    local_roots = checkpoint_to_scratch(local_roots, "components")
    components = local_roots.groupBy("node").agg(F.min("leader").alias("component"))
    conflicts = lookup_join(local_roots, components, ["node"]).where(
        "leader != component"
    )
    if conflicts.isEmpty():
        return components
    contracted_edges = checkpoint_to_scratch(
        conflicts.selectExpr("leader AS src", "component AS dst").distinct(), "leaders"
    )
    if contracted_edges.count() <= _LAST_EDGES:
        merged = contracted_edges.coalesce(1).mapInPandas(
            partial(_contract_partition, seed=level), local_roots.schema
        )
    else:
        merged = connected_components(contracted_edges, level + 1)
    labelled = lookup_join(
        components, merged.toDF("component", "merged"), ["component"]
    )
    return labelled.select("node", coalesce("merged", "component").alias("component"))


def _contract_partition(
    batches: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield find_local_roots(pd.concat(buffer), seed)
            buffer, edge_count = [], 0
    if buffer:
        yield find_local_roots(pd.concat(buffer), seed)


def find_local_roots(edges: pd.DataFrame, seed: int = 0) -> pd.DataFrame:
    """Run a vectorised union-find, rooting each component at its node with the lowest hash."""
    nodes, endpoints = np.unique(
        edges[["src", "dst"]].to_numpy().ravel(), return_inverse=True
    )
    hash_order = np.argsort(pd.util.hash_array(nodes + seed))
    rank = np.argsort(hash_order)
    left = rank[endpoints[0::2]]
    right = rank[endpoints[1::2]]
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame(
        {"node": nodes[hash_order], "leader": nodes[hash_order[parent]]}
    )
