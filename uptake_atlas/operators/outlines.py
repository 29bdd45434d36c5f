"""Operators that explode shapes into ring and edge rows, so that processing benefits from Spark's code generation.

A ``shapes`` DataFrame has a ``polygons`` column; its other columns form the shape's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import consecutive_pairs

# Upper bound on the area that rounding an edge's coordinates to doubles can add to a zero-area shape.
_AREA_ROUNDING_ERROR = "(abs(x1 - x0) * greatest(abs(y0), abs(y1)) + abs(y1 - y0) * greatest(abs(x0), abs(x1))) / pow(2, 51)"


def shape_key_columns(shapes: DataFrame) -> list[str]:
    """Return the columns that identify a shape: all except ``polygons``."""
    return [name for name in shapes.columns if name != "polygons"]


def explode_rings(shapes: DataFrame) -> DataFrame:
    """Explode ``polygons`` into one row per ``ring``, with ``polygon_no`` and ``ring_no``; ring 0 is the exterior."""
    keys = shape_key_columns(shapes)
    polygons = shapes.select(
        *keys, F.posexplode("polygons").alias("polygon_no", "rings")
    )
    return polygons.select(
        *keys, "polygon_no", F.posexplode("rings").alias("ring_no", "ring")
    )


def collect_rings(rings: DataFrame) -> DataFrame:
    """Collect ring rows back into ``polygons``; the inverse of :func:`explode_rings`."""

    def collect_sorted(index_col: str, value_col: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(index_col, value_col)))[value_col]

    keys = rings.drop("polygon_no", "ring_no", "ring").columns
    polygons = (
        rings.repartition(*keys)
        .groupBy(*keys, "polygon_no")
        .agg(collect_sorted("ring_no", "ring").alias("rings"))
    )
    return polygons.groupBy(*keys).agg(
        collect_sorted("polygon_no", "rings").alias("polygons")
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per edge, from ``(x0, y0)`` to ``(x1, y1)``."""
    passthrough_columns = [name for name in rings.columns if name != "ring"]
    edges = rings.select(
        *passthrough_columns, F.inline(consecutive_pairs(F.col("ring")))
    )
    return edges.selectExpr(
        *passthrough_columns,
        "start[0] AS x0",
        "start[1] AS y0",
        "end[0] AS x1",
        "end[1] AS y1",
    )


def compute_centroids(shapes: DataFrame) -> DataFrame:
    """Replace ``polygons`` with the ``longitude`` and ``latitude`` of their area-weighted planar centroid.

    Holes are subtracted, and winding order does not matter. Shapes without a positive area are dropped.
    """
    keys = shape_key_columns(shapes)
    # Each edge forms a signed triangle with its ring's first vertex, which preserves precision for small areas.
    edges = explode_edges(
        explode_rings(shapes).selectExpr("*", "ring[0][0] AS x", "ring[0][1] AS y")
    )
    triangles = edges.withColumn(
        "area", F.expr("((x0 - x) * (y1 - y) - (x1 - x) * (y0 - y)) / 2")
    )
    ring_totals = triangles.groupBy(*keys, "polygon_no", "ring_no").agg(
        F.sum("area").alias("area"),
        F.expr("sum(area * (x + x0 + x1) / 3)").alias("moment_x"),
        F.expr("sum(area * (y + y0 + y1) / 3)").alias("moment_y"),
        F.expr(f"sum({_AREA_ROUNDING_ERROR})").alias("noise"),
    )
    sign = F.expr("signum(area) * if(ring_no = 0, 1, -1)")
    signed_sums = (
        F.sum(sign * F.col(name)).alias(name)
        for name in ("area", "moment_x", "moment_y")
    )
    shape_totals = (
        ring_totals.groupBy(*keys)
        .agg(*signed_sums, F.sum("noise").alias("noise"))
        .filter("area > noise")
    )
    return shape_totals.selectExpr(
        *keys,
        "try_divide(moment_x, area) AS longitude",
        "try_divide(moment_y, area) AS latitude",
    )
