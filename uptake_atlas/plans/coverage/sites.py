"""Sites (the distinct locations of listed organisations) and the areas that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.sphere import is_valid_coordinate
from uptake_atlas.functions.stages import is_adopted
from uptake_atlas.operators.containment import join_containing_shapes
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.plans.areas.gazetteer import read_shapes
from uptake_atlas.plans.report.combine import filter_named_rows
from uptake_atlas.plans.report.engagements import extract_engagement_rows
from uptake_atlas.registry import job
from uptake_atlas.sources.geojson import LAYERS
from uptake_atlas.sources.tables import read_table

COORDINATE_COLUMNS = ["latitude", "longitude"]
SITE_KEY = ["name", *COORDINATE_COLUMNS]


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``(name, latitude, longitude)`` rows of named organisations with valid coordinates."""
    organisations = filter_named_rows(read_table(spark, data_dir, "organisations"))
    return (
        organisations.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))
        .select(*SITE_KEY)
        .distinct()
    )


def read_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``(name, project_name)`` pairs that any export row reports as adopted."""
    engagements = extract_engagement_rows(
        read_table(spark, data_dir, "portfolio_exports")
    )
    return (
        engagements.filter(is_adopted(F.col("stage_number")))
        .select("name", "project_name")
        .distinct()
    )


def read_adopting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sites whose organisation has adopted at least one project."""
    adopters = read_adoptions(spark, data_dir).select("name").distinct()
    return skew_join(read_sites(spark, data_dir), adopters, "name", "left_semi")


def assign_points_to_areas(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return one row per distinct point and containing ``layer``, with the lowest matching ``area_code``."""
    matches = join_containing_shapes(points, shapes)
    return matches.groupBy(*points.columns, "layer").agg(
        F.min("area_code").alias("area_code")
    )


@job
def assign_sites_to_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with the codes of its small area, authority and health region, or null where unmatched."""
    sites = read_sites(spark, data_dir)
    code_exprs = (
        F.min(F.when(F.col("layer") == layer, F.col("area_code"))).alias(
            f"{layer}_code"
        )
        for layer in LAYERS
    )
    matches = join_containing_shapes(sites, read_shapes(spark, data_dir, *LAYERS))
    return sites.join(matches.groupBy(*SITE_KEY).agg(*code_exprs), SITE_KEY, "left")
