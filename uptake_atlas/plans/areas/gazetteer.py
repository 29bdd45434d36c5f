"""Deduplicated LSOA reference table for distance and coverage analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import total_population
from uptake_atlas.operators.outlines import compute_centroids
from uptake_atlas.plans.boundaries.store import read_boundaries
from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import get_shapes_with_area_code
from uptake_atlas.sources.tables import read_table


def read_shapes(spark: SparkSession, data_dir: str, *layers: str) -> DataFrame:
    """Read boundary features that have an area code and valid polygons from the given layers (all by default)."""
    return get_shapes_with_area_code(read_boundaries(spark, data_dir), *layers)


def compute_area_centroids(shapes: DataFrame) -> DataFrame:
    """Return ``(lsoa_code, longitude, latitude)``, using each code's first feature that has a centroid."""
    centroids = compute_centroids(
        shapes.selectExpr("feature_id", "area_code AS lsoa_code", "polygons")
    )
    first_coordinates = (
        F.min_by(axis, "feature_id").alias(axis) for axis in ("longitude", "latitude")
    )
    return centroids.groupBy("lsoa_code").agg(*first_coordinates)


def read_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(lsoa_code, imd_decile)``, keeping the most deprived decile for duplicate codes."""
    deprivation = read_table(spark, data_dir, "lsoa_deprivation")
    return deprivation.groupBy("lsoa_code").agg(F.min("imd_decile").alias("imd_decile"))


def read_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(lsoa_code, population)``, keeping the largest complete count for duplicate codes."""
    age_counts = read_table(spark, data_dir, "lsoa_age")
    return age_counts.groupBy("lsoa_code").agg(
        F.max(total_population()).alias("population")
    )


@job
def lsoa_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, population (0 if unknown) and deprivation decile of each LSOA that has a shape."""
    return (
        compute_area_centroids(read_shapes(spark, data_dir, "lsoa"))
        .join(read_populations(spark, data_dir), "lsoa_code", "left")
        .join(read_deciles(spark, data_dir), "lsoa_code", "left")
        .fillna(0, ["population"])
    )
