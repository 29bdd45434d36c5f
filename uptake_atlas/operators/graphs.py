"""Connected components and shortest hop counts over a DataFrame of edges ``(a, b)``.

Both algorithms are iterative. In each iteration, tasks solve the problem locally on bounded chunks of
neighbouring edges, and Spark merges the results by node. A label therefore propagates across a whole
chunk per iteration instead of one edge, and a high-degree node is split across chunks. Every iteration
is materialised to a table, and there is no limit on the number of iterations.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.workspace import materialise

LINKS_PER_CHUNK = 1_000_000

# True if the edge from ``a`` improves on the best known path to ``b``.
_IS_SHORTER_PATH = "hops IS NOT NULL AND (b_hops IS NULL OR struct(hops + 1, source) < struct(b_hops, b_source))"


def connected_components(
    edges: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for every node with a neighbour. The component ID is an arbitrary member.

    Each iteration contracts nodes into leaders chosen by a hash seeded with the iteration number, which shrinks
    any graph geometrically (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    edges = materialise(edges.select("a", "b").filter("a != b"))
    node_type = edges.schema["a"].dataType.simpleString()
    leader_mappings = []
    while edge_count := edges.count():
        priority_columns = {
            f"draw_{endpoint}": F.xxhash64(endpoint, F.lit(len(leader_mappings)))
            for endpoint in "ab"
        }
        # Chunks never span partitions, so coalesce small partitions: extra chunk boundaries cost extra iterations.
        sorted_edges = edges.orderBy("a", "b").coalesce(
            -(-edge_count // links_per_chunk)
        )
        chunks = (
            _with_chunk_id(sorted_edges, links_per_chunk)
            .withColumns(priority_columns)
            .groupBy("chunk")
        )
        local_leaders = chunks.applyInArrow(
            _find_chunk_leaders, f"node {node_type}, draw long, leader {node_type}"
        )
        leaders = materialise(
            local_leaders.groupBy("node").agg(
                F.min(F.struct("draw", "leader")).leader.alias("leader")
            )
        )
        leader_mappings.append(leaders)
        relabelled = edges.join(leaders.toDF("a", "new_a"), "a").join(
            leaders.toDF("b", "new_b"), "b"
        )
        contracted_edges = relabelled.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialise(contracted_edges.filter("a != b").distinct())

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        resolved = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, links_per_chunk: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return ``(node, hops, source)`` for every node reachable from the single-column ``sources``.

    Edges are treated as undirected. Ties are broken by the lowest source.
    """
    paths = materialise(
        sources.toDF("node")
        .dropna()
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS source")
    )
    directed_edges = _with_chunk_id(
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").orderBy("a", "b"),
        links_per_chunk,
    )
    for iteration in itertools.count():
        # A path with at most ``iteration`` hops is final, so edges into its node can be dropped.
        directed_edges = materialise(
            directed_edges.select("chunk", "a", "b")
            .join(paths.toDF("b", "b_hops", "b_source"), "b", "left")
            .filter(f"b_hops IS NULL OR b_hops > {iteration}")
            .join(paths.toDF("a", "hops", "source"), "a", "left")
        )
        if directed_edges.filter(_IS_SHORTER_PATH).isEmpty():
            return paths
        local_paths = (
            directed_edges.drop("b_hops", "b_source")
            .groupBy("chunk")
            .applyInArrow(_find_chunk_shortest_paths, paths.schema)
        )
        best_paths = (
            local_paths.unionByName(paths)
            .groupBy("node")
            .agg(F.min(F.struct("hops", "source")).alias("best"))
        )
        paths = materialise(best_paths.select("node", "best.*"))


def _with_chunk_id(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Add a ``chunk`` ID to sorted edges. Similar codes tend to be connected, so a chunk holds whole neighbourhoods."""
    return edges.withColumn(
        "chunk", F.expr(f"monotonically_increasing_id() div {chunk_size}")
    )


def _index_endpoints(chunk: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode a chunk's edges, returning the distinct nodes and the indices of ``a`` and ``b``."""
    endpoints = pa.concat_arrays(
        [*chunk["a"].chunks, *chunk["b"].chunks]
    ).dictionary_encode()
    a, b = np.split(endpoints.indices.to_numpy(), 2)
    return endpoints.dictionary, a, b


def _find_chunk_leaders(chunk: pa.Table) -> pa.Table:
    """Map each node to its leader: the node with the lowest ``draw`` hash in its component within this chunk."""
    nodes, a, b = _index_endpoints(chunk)
    priorities = np.empty(len(nodes), np.int64)
    priorities[a], priorities[b] = (
        chunk["draw_a"].to_numpy(),
        chunk["draw_b"].to_numpy(),
    )
    priority_order = np.argsort(priorities)
    rank = np.argsort(priority_order)
    parent = np.arange(len(nodes))
    a = rank[a]
    b = rank[b]
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    leader_indices = priority_order[parent[rank]]
    return pa.table(
        {
            "node": nodes,
            "draw": priorities[leader_indices],
            "leader": nodes.take(leader_indices),
        }
    )


def _find_chunk_shortest_paths(chunk: pa.Table) -> pa.Table:
    """Extend known paths along this chunk's ``a`` to ``b`` edges and return the shortest to each reached node."""
    nodes, a, b = _index_endpoints(chunk)
    has_path = chunk["hops"].is_valid()
    known_paths = chunk.filter(has_path)
    sources = known_paths["source"].unique().sort()
    # Encode each path as one integer cost that sorts by hops, then by source.
    hop_cost = max(len(sources), 1)
    infinite_cost = np.iinfo(np.int64).max
    cost = np.full(len(nodes), infinite_cost)
    source_ranks = pc.index_in(known_paths["source"], sources).to_numpy()
    cost[a[has_path.to_numpy()]] = (
        known_paths["hops"].to_numpy() * np.int64(hop_cost) + source_ranks
    )
    changed = cost != infinite_cost
    while changed.any():
        active_edges = changed[a]
        previous_cost = cost.copy()
        np.minimum.at(cost, b[active_edges], previous_cost[a[active_edges]] + hop_cost)
        changed = cost != previous_cost
    reached = cost != infinite_cost
    hops, source_indices = np.divmod(cost[reached], hop_cost)
    return pa.table(
        {
            "node": nodes.filter(reached),
            "hops": hops.astype(np.int32),
            "source": sources.take(source_indices),
        }
    )
