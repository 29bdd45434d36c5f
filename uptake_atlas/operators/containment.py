"""Point-in-polygon spatial join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import latitudes, longitudes
from uptake_atlas.operators.frames import with_column_no_pushdown
from uptake_atlas.operators.outlines import (
    explode_edges,
    explode_rings,
    shape_key_columns,
)
from uptake_atlas.workspace import materialise

# Rings are split into horizontal bands whose height is this multiple of the ring's mean edge height.
_EDGES_PER_BAND = 8

# Ray casting test: true if an edge crosses the ray running east from the point.
_CROSSES_RAY = """
    (y0 > latitude) != (y1 > latitude)
    AND longitude < x0 + try_divide((latitude - y0) * (x1 - x0), y1 - y0)
"""


def join_containing_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each point to every shape that contains it, i.e. inside an exterior ring and outside that ring's holes.

    ``points`` must be distinct rows with ``longitude`` and ``latitude``. ``shapes`` must have ``polygons``,
    and its other columns must form a unique key. The result has all columns of both except ``polygons``.

    Candidate rings are found with a grid index whose cells are sized to each ring. Each point is then tested
    only against the edges in its own latitude band. Geometries are never replicated per point or per cell, so a
    region with a million points costs no more per point than a small area.
    """
    pair_key = [*points.columns, *shape_key_columns(shapes)]
    rings = materialise(_rings_with_bounds(shapes))
    candidates = _join_points_to_bboxes(points, rings).select(
        *pair_key, "polygon_no", "ring_no", "ring_id", _band_index("latitude")
    )
    # Force a sort-merge join: Spark estimates the size from the far fewer rings and could broadcast the edges.
    crossings = candidates.join(
        _explode_edge_bands(rings).hint("merge"), ["ring_id", "band"]
    ).filter(_CROSSES_RAY)

    # Repartition by point so that one shuffle serves all three aggregations: by ring, by polygon and by shape.
    crossing_counts = (
        crossings.repartition(*points.columns)
        .groupBy(*pair_key, "polygon_no", "ring_no")
        .count()
    )
    enclosing_rings = crossing_counts.filter("count % 2 = 1")
    polygons = enclosing_rings.groupBy(*pair_key, "polygon_no").agg(
        F.max("ring_no").alias("last_ring")
    )
    return polygons.filter("last_ring = 0").select(*pair_key).distinct()


def _rings_with_bounds(shapes: DataFrame) -> DataFrame:
    """Return one row per non-degenerate ring, with its bounding box, grid cell size and mean edge height."""
    rings = with_column_no_pushdown(explode_rings(shapes), "xs", longitudes("ring"))
    ring_stats = with_column_no_pushdown(rings, "ys", latitudes("ring")).selectExpr(
        "* EXCEPT (xs, ys)",
        "array_min(xs) AS west",
        "array_max(xs) AS east",
        "array_min(ys) AS south",
        "array_max(ys) AS north",
        "aggregate(sequence(1, size(ys) - 1), 0D, (sum, i) -> sum + abs(ys[i] - ys[i - 1])) / size(ys) AS mean_climb",
    )
    return ring_stats.filter("east > west AND north > south").selectExpr(
        "*",
        "pow(2, ceil(log2(greatest(east - west, north - south)))) AS cell_size",
        "monotonically_increasing_id() AS ring_id",
    )


def _join_points_to_bboxes(points: DataFrame, rings: DataFrame) -> DataFrame:
    """Join points to the rings whose bounding box contains them. A box overlaps at most four cells of its grid."""
    points_per_grid = points.withColumn(
        "cell_size", F.explode(rings.agg(F.collect_set("cell_size")).scalar())
    )
    point_cells = points_per_grid.withColumns(
        {
            "cell_x": _grid_cell_index("longitude"),
            "cell_y": _grid_cell_index("latitude"),
        }
    )
    bbox_cells = (
        rings.drop("ring")
        .withColumn(
            "cell_x",
            F.explode(F.sequence(_grid_cell_index("west"), _grid_cell_index("east"))),
        )
        .withColumn(
            "cell_y",
            F.explode(F.sequence(_grid_cell_index("south"), _grid_cell_index("north"))),
        )
    )
    in_bbox = "longitude BETWEEN west AND east AND latitude BETWEEN south AND north"
    return point_cells.join(
        bbox_cells.hint("merge"), ["cell_size", "cell_x", "cell_y"]
    ).filter(in_bbox)


def _explode_edge_bands(rings: DataFrame) -> DataFrame:
    """Return one row for each edge and each band it intersects."""
    edges = explode_edges(rings.select("ring_id", "south", "mean_climb", "ring"))
    return edges.withColumn(
        "band", F.explode(F.sequence(_band_index("y0"), _band_index("y1")))
    ).drop("south", "mean_climb")


def _grid_cell_index(coordinate: str) -> Column:
    return F.expr(f"floor({coordinate} / cell_size)")


def _band_index(latitude: str) -> Column:
    return F.expr(
        f"floor(({latitude} - south) / ({_EDGES_PER_BAND} * mean_climb))"
    ).alias("band")
