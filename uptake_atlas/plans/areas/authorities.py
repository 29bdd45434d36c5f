"""Mapping of LSOAs to local authorities, and reconciliation of merged authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake_atlas.operators.containment import join_containing_shapes
from uptake_atlas.operators.dissolving import dissolve
from uptake_atlas.operators.outlines import compute_centroids
from uptake_atlas.plans.areas.gazetteer import read_shapes
from uptake_atlas.plans.areas.profiles import AUTHORITY_MEASURES, layer_codes
from uptake_atlas.plans.boundaries.store import read_boundaries
from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import get_valid_shapes
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import materialise

# Percentages can be averaged over predecessors; a quintile cannot.
_AVERAGED_DATASETS = ("population", "ethnicity")


@job
def areas_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join LSOAs to authorities, returning one row per LSOA and authority that contains its centroid."""
    boundaries = read_boundaries(spark, data_dir)

    def get_layer_shapes(layer: str) -> DataFrame:
        features = get_valid_shapes(boundaries, layer).select(
            "feature_id", "area_code", "polygons"
        )
        return features.toDF(f"{layer}_feature_id", f"{layer}_code", "polygons")

    matches = join_containing_shapes(
        compute_centroids(get_layer_shapes("lsoa")), get_layer_shapes("la")
    )
    return matches.select(
        "lsoa_feature_id",
        "la_feature_id",
        "lsoa_code",
        "la_code",
        "longitude",
        "latitude",
    )


@job
def dissolve_old_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve LSOAs into former authority boundaries, so that older statistics can be mapped.

    Each LSOA code uses its first valid feature and is assigned to its lowest authority code in the deprivation
    table. ``geometry`` is a GeoJSON MultiPolygon, or null if the members' edges all cancel out.
    """
    shapes_by_code = read_shapes(spark, data_dir, "lsoa").groupBy(
        F.col("area_code").alias("lsoa_code")
    )
    deprivation = read_table(spark, data_dir, "lsoa_deprivation").filter(
        "la_code IS NOT NULL"
    )
    authorities = deprivation.groupBy("lsoa_code").agg(
        F.min("la_code").alias("la_code")
    )
    members = shapes_by_code.agg(
        F.min_by("polygons", "feature_id").alias("polygons")
    ).join(authorities, "lsoa_code")
    members = materialise(members.select("la_code", "polygons"))
    counts = members.groupBy("la_code").agg(F.count("*").alias("lsoa_count"))
    return counts.join(dissolve(members, "la_code"), "la_code", "left").fillna(
        0, ["outline_edges", "outline_km"]
    )


@job
def authority_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the old authority codes used in the statistics to current codes through their shared LSOAs.

    ``is_main`` flags each old code's main successor: the one with the most shared LSOAs, then the lowest code.
    """
    new_codes = areas_within(spark, data_dir).select(
        "lsoa_code", F.col("la_code").alias("new_code")
    )
    old_codes = read_table(spark, data_dir, "lsoa_deprivation").select(
        "lsoa_code", F.col("la_code").alias("old_code")
    )
    shared_lsoas = (
        old_codes.dropna().distinct().join(new_codes.dropna().distinct(), "lsoa_code")
    )
    crosswalk = shared_lsoas.groupBy("old_code", "new_code").agg(
        F.count("*").alias("lsoa_count")
    )
    old_code_window = Window.partitionBy("old_code")
    share = F.col("lsoa_count") / F.sum("lsoa_count").over(old_code_window)
    is_main = (
        F.row_number().over(old_code_window.orderBy(F.desc("lsoa_count"), "new_code"))
        == 1
    )
    return crosswalk.withColumns({"share": share, "is_main": is_main})


@job
def fill_authority_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's two percentage metrics, imputing values missing after a merger from its predecessors.

    Predecessors are weighted by LSOA count. ``origin`` is ``given``, ``predecessors`` or ``missing``.
    """
    metrics = {dataset: AUTHORITY_MEASURES[dataset] for dataset in _AVERAGED_DATASETS}
    metric_cols = {
        metric: F.when(F.col("dataset") == dataset, F.col(metric))
        for dataset, metric in metrics.items()
    }
    reported = (
        read_table(spark, data_dir, "la_statistics")
        .withColumns(metric_cols)
        .unpivot("la_code", list(metric_cols), "metric", "given")
        .filter("given IS NOT NULL")
        .distinct()
        .groupBy("la_code", "metric")
        .agg(F.avg("given").alias("given"))
    )
    imputed = (
        authority_code_crosswalk(spark, data_dir)
        .filter("is_main")
        .join(reported.withColumnRenamed("la_code", "old_code"), "old_code")
        .groupBy(F.col("new_code").alias("la_code"), "metric")
        .agg(F.expr("sum(given * lsoa_count) / sum(lsoa_count)").alias("inherited"))
    )
    origin = (
        F.when(F.col("given").isNotNull(), "given")
        .when(F.col("inherited").isNotNull(), "predecessors")
        .otherwise("missing")
    )
    return (
        layer_codes(read_table(spark, data_dir, "boundary_features"), "la")
        .withColumn("metric", F.explode(F.lit(list(metric_cols))))
        .join(reported, ["la_code", "metric"], "left")
        .join(imputed, ["la_code", "metric"], "left")
        .select(
            "la_code",
            "metric",
            F.coalesce("given", "inherited").alias("value"),
            origin.alias("origin"),
        )
    )
