"""Boundary simplification to reduce map load times."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import point_count, to_geojson
from uptake_atlas.functions.thinning import removal_order, drop_points
from uptake_atlas.functions.wkb import to_wkb
from uptake_atlas.operators.frames import spread, with_column_no_pushdown
from uptake_atlas.operators.outlines import explode_rings, collect_rings
from uptake_atlas.operators.topology import thin_shared_borders
from uptake_atlas.plans.boundaries.store import read_boundaries
from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import get_valid_shapes
from uptake_atlas.workspace import materialise

# Fraction of points to retain in each dashboard layer.
OUTLINE_SHARES = {"la": Decimal("0.2141"), "ics": Decimal("0.0475")}
LAYER_SHARES = {"lsoa": Decimal("0.5"), **OUTLINE_SHARES}


@job
def simplify_boundaries(
    spark: SparkSession, data_dir: str, shares: Mapping[str, Decimal] = OUTLINE_SHARES
) -> DataFrame:
    """Simplify each authority and region ring independently with Visvalingam's algorithm, preserving all rings."""
    shapes = _shapes_with_share(spark, data_dir, shares).drop("area_code", "area_name")
    rings = spread(explode_rings(shapes), "feature_id", "polygon_no", "ring_no")
    ranked = with_column_no_pushdown(rings, "order", removal_order("ring")["index"])
    # Retain the target fraction of each ring's points, rounded up: at least three, always including the first.
    num_points = F.size("ring") - 1
    num_to_drop = F.greatest(
        num_points - F.greatest(F.ceil(num_points * F.col("share")), F.lit(3)), F.lit(0)
    ).cast("int")
    simplified = ranked.withColumn(
        "ring", drop_points(F.col("ring"), F.slice("order", 1, num_to_drop))
    )
    return collect_rings(simplified.drop("order", "share")).select(
        "feature_id",
        "layer",
        "points_before",
        point_count("polygons").alias("points_after"),
        F.hex(to_wkb("geometry_type", "polygons")).alias("wkb_hex"),
    )


@job
def simplify_shared_borders(
    spark: SparkSession, data_dir: str, shares: Mapping[str, Decimal] = LAYER_SHARES
) -> DataFrame:
    """Simplify each layer to a fraction of its points without creating gaps or overlaps between adjacent areas.

    Returns each valid feature with its simplified GeoJSON ``geometry``. Border junctions are always
    retained, so a layer can exceed its ``target_share``.
    """
    shapes = materialise(_shapes_with_share(spark, data_dir, shares))
    simplified = shapes.drop("polygons").join(thin_shared_borders(shapes), "feature_id")
    return simplified.select(
        "feature_id",
        "layer",
        "area_code",
        "area_name",
        F.col("share").cast("double").alias("target_share"),
        "points_before",
        point_count("polygons").alias("points_after"),
        to_geojson(F.col("geometry_type"), F.col("polygons")).alias("geometry"),
    )


def _shapes_with_share(
    spark: SparkSession, data_dir: str, shares: Mapping[str, Decimal]
) -> DataFrame:
    share = F.coalesce(
        *(
            F.when(F.col("layer") == layer, Decimal(str(fraction)))
            for layer, fraction in shares.items()
        )
    )
    shapes = get_valid_shapes(read_boundaries(spark, data_dir), *shares)
    return shapes.withColumns(
        {"share": share, "points_before": point_count("polygons")}
    )
