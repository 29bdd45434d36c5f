"""Border adjacency between shapes. Adjacent shapes must have identical vertices along their shared border."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.operators.outlines import explode_edges, explode_rings

_EDGE_KEY = ["layer", "x0", "y0", "x1", "y1"]
_ENDPOINT_SWAP = {"x0": "x1", "y0": "y1", "x1": "x0", "y1": "y0"}


def to_undirected_edges(directed_edges: DataFrame) -> DataFrame:
    """Drop zero-length edges and put the smaller endpoint first, flagging reversed edges as ``turned``."""
    is_reversed = F.expr("x0 > x1 OR x0 = x1 AND y0 > y1")
    endpoints = {
        name: F.when(is_reversed, F.col(other)).otherwise(F.col(name))
        for name, other in _ENDPOINT_SWAP.items()
    }
    return directed_edges.filter("x0 != x1 OR y0 != y1").withColumns(
        {"turned": is_reversed, **endpoints}
    )


def count_shared_edges(shapes: DataFrame) -> DataFrame:
    """Return ``(layer, code_a, code_b, shared_edges)`` for each pair of areas in a layer that share edges.

    ``shapes`` must have ``layer``, ``area_code`` and ``polygons``. Areas are matched by a self-join
    on the edge key, which avoids comparing shapes pairwise.
    """
    directed_edges = explode_edges(
        explode_rings(shapes.select("layer", "area_code", "polygons"))
    )
    edges = (
        to_undirected_edges(directed_edges).select(*_EDGE_KEY, "area_code").distinct()
    )
    # Force a sort-merge join: Spark estimates the size from the far fewer shapes and could broadcast the edges.
    pairs = edges.toDF(*_EDGE_KEY, "code_a").join(
        edges.toDF(*_EDGE_KEY, "code_b").hint("merge"), _EDGE_KEY
    )
    return (
        pairs.filter("code_a < code_b")
        .groupBy("layer", "code_a", "code_b")
        .agg(F.count("*").alias("shared_edges"))
    )
