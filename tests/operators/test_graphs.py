from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_same_rows, collect_rows
from uptake_atlas.operators.graphs import (
    LINKS_PER_CHUNK,
    connected_components,
    find_nearest_sources,
)


def make_edge_case_graph():
    """Build an edge list with a long path, a star, a sparse random graph, duplicate edges and a self-loop."""
    rng = random.Random(1)
    path_edges = [(f"chain {i:03}", f"chain {i + 1:03}") for i in range(300)]
    star_edges = [("hub", f"spoke é{i}") for i in range(200)]
    random_edges = [
        (f"knot {a}", f"knot {b}")
        for a, b in (rng.sample(range(150), 2) for _ in range(110))
    ]
    return [*path_edges, *star_edges, *random_edges, *star_edges[:5], ("hub", "hub")]


def reference_routes(edges, sources):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    routes, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        routes |= frontier
        candidates = [
            (node, (hops + 1, source))
            for start, (hops, source) in frontier.items()
            for node in neighbours[start]
        ]
        frontier = {
            node: route
            for node, route in sorted(candidates, reverse=True)
            if node not in routes
        }
    return routes


@pytest.mark.parametrize("links_per_chunk", [LINKS_PER_CHUNK, 5])
def test_connected_components_are_independent_of_chunk_size(
    spark, many_tasks, links_per_chunk
):
    edges = make_edge_case_graph()
    components = dict(
        collect_rows(
            connected_components(
                spark.createDataFrame(edges, "a string, b string"), links_per_chunk
            )
        )
    )
    assert components.keys() == {node for edge in edges for node in edge}
    for component in set(components.values()):
        assert {
            node for node in components if components[node] == component
        } == reference_routes(edges, [component]).keys()


@pytest.mark.parametrize("links_per_chunk", [LINKS_PER_CHUNK, 120])
def test_nearest_sources_match_breadth_first_search(spark, many_tasks, links_per_chunk):
    edges = make_edge_case_graph()
    sources = ["chain 010", "chain 000", "knot 3", "knot 77", "knot 3", "alone"]
    nearest_df = find_nearest_sources(
        spark.createDataFrame(edges, "a string, b string"),
        spark.createDataFrame([*sources, None], "string"),
        links_per_chunk,
    )
    assert_same_rows(
        nearest_df,
        [(node, *route) for node, route in reference_routes(edges, sources).items()],
    )
