"""Dissolve shapes that have identical vertices along their shared borders.

Interior edges occur twice and cancel out in an aggregation over all edges. Only a group's remaining outline edges
are shuffled to a single task to be assembled into rings.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import MULTIPOLYGON, consecutive_pairs
from uptake_atlas.functions.sphere import distance_km
from uptake_atlas.operators.borders import to_undirected_edges
from uptake_atlas.operators.frames import with_column_no_pushdown
from uptake_atlas.operators.outlines import explode_edges, explode_rings

_ENDPOINT_COLUMNS = ("x0", "y0", "x1", "y1")

Point = tuple[float, float]


def dissolve(shapes: DataFrame, group_col: str) -> DataFrame:
    """Dissolve shapes by the string column ``group_col``.

    Return ``outline_edges``, ``outline_km`` and a GeoJSON ``geometry`` for each group that has an outline.
    """
    x, y = F.col("ring")[0][0], F.col("ring")[0][1]
    shoelace_sum = F.aggregate(
        consecutive_pairs(F.col("ring")),
        F.lit(0.0),
        lambda acc, edge: acc
        + (edge.start[0] - x) * (edge.end[1] - y)
        - (edge.end[0] - x) * (edge.start[1] - y),
    )
    rings = explode_rings(shapes.select(group_col, "polygons"))
    rings = with_column_no_pushdown(
        rings, "inside_left", (shoelace_sum > 0) == (F.col("ring_no") == 0)
    )
    grouped_edges = to_undirected_edges(explode_edges(rings)).groupBy(
        group_col, *_ENDPOINT_COLUMNS
    )
    edge_counts = grouped_edges.agg(
        F.count("*").alias("uses"),
        F.expr("count_if(inside_left != turned)").alias("lefts"),
    )
    length = distance_km(F.col("y0"), F.col("x0"), F.col("y1"), F.col("x1")).alias("km")
    outline = edge_counts.filter("uses % 2 = 1").select(
        group_col, *_ENDPOINT_COLUMNS, F.expr("2 * lefts > uses AS forwards"), length
    )

    def build_geometry(edges: pa.Table) -> pa.Table:
        rows = sorted(
            zip(*(edges[name].to_pylist() for name in (*_ENDPOINT_COLUMNS, "forwards")))
        )
        directed = [
            ((x0, y0), (x1, y1)) if is_forward else ((x1, y1), (x0, y0))
            for x0, y0, x1, y1, is_forward in rows
        ]
        geometry = json.dumps(
            {
                "type": MULTIPOLYGON,
                "coordinates": _rings_to_polygons(list(_trace_rings(directed))),
            }
        )
        metrics = {
            "outline_edges": [len(edges)],
            "outline_km": [math.fsum(edges["km"].to_pylist())],
        }
        return pa.table(
            {group_col: edges[group_col][:1], **metrics, "geometry": [geometry]}
        )

    schema = (
        f"{group_col} string, outline_edges long, outline_km double, geometry string"
    )
    return outline.groupBy(group_col).applyInArrow(build_geometry, schema)


def _trace_rings(edges: list[tuple[Point, Point]]) -> Iterator[np.ndarray]:
    """Yield closed rings that use each edge exactly once.

    Edges must have the interior on their left, and every vertex must have even degree. At a junction, taking the
    sharpest left turn follows the same interior region. When the path revisits a vertex, the loop is split off as
    its own ring, so no ring touches itself.
    """
    adjacency: dict[Point, set[Point]] = defaultdict(set)
    for start, end in edges:
        adjacency[start].add(end)
        adjacency[end].add(start)

    def bearing(origin: Point, target: Point) -> float:
        return math.atan2(target[1] - origin[1], target[0] - origin[0])

    for vertex, next_vertex in edges:
        path = {vertex: None}
        while next_vertex in adjacency[vertex]:
            adjacency[vertex].remove(next_vertex)
            adjacency[next_vertex].remove(vertex)
            back_bearing, vertex = bearing(next_vertex, vertex), next_vertex
            if vertex in path:
                ring = [vertex]
                while vertex in path:
                    ring.append(path.popitem()[0])
                yield np.array(ring[::-1])
            if not path:
                break
            path[vertex] = None
            next_vertex = min(
                adjacency[vertex],
                key=lambda point: (
                    (back_bearing - bearing(vertex, point)) % math.tau,
                    point,
                ),
            )


def _rings_to_polygons(rings: list[np.ndarray]) -> list[list]:
    """Group rings into polygons, making each clockwise ring a hole of the smallest exterior ring that contains it."""
    areas = np.array(list(map(_signed_area, rings)))
    bbox_min, bbox_max = (
        np.array([reducer(ring, axis=0) for ring in rings])
        for reducer in (np.min, np.max)
    )
    polygons = {idx: [rings[idx].tolist()] for idx in np.flatnonzero(areas >= 0)}
    for hole in np.flatnonzero(areas < 0):
        point = rings[hole][:2].mean(axis=0)
        candidates = np.flatnonzero(
            (areas > 0) & ((bbox_min <= point) & (point <= bbox_max)).all(axis=1)
        )
        shell = min(
            (idx for idx in candidates if _ring_contains_point(rings[idx], point)),
            key=areas.item,
            default=hole,
        )
        polygons.setdefault(shell, []).append(rings[hole].tolist())
    return list(polygons.values())


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _ring_contains_point(ring: np.ndarray, point: np.ndarray) -> bool:
    (x0, y0), (x1, y1) = (ring[:-1] - point).T, (ring[1:] - point).T
    return bool((((y0 > 0) != (y1 > 0)) & ((x0 * y1 > x1 * y0) == (y1 > y0))).sum() % 2)
