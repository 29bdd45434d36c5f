"""Distances between residents and project sites.

Distances are great-circle kilometres from a small area's centroid. Sites are deduplicated by coordinates
before the spatial join, so many organisations at one address cost no more than a single site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import is_deprived
from uptake_atlas.operators.graphs import find_nearest_sources
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.operators.proximity import join_nearest, join_within_radius
from uptake_atlas.plans.areas.gazetteer import (
    compute_area_centroids,
    lsoa_gazetteer,
    read_shapes,
)
from uptake_atlas.plans.areas.neighbours import build_adjacency_links
from uptake_atlas.plans.areas.profiles import layer_codes
from uptake_atlas.plans.coverage.sites import (
    COORDINATE_COLUMNS,
    SITE_KEY,
    assign_points_to_areas,
    read_adopting_sites,
    read_adoptions,
    read_sites,
)
from uptake_atlas.registry import job
from uptake_atlas.session import run_concurrently
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import materialise

CATCHMENT_KM = 3.0
WALKING_KM = 1.0
WELL_SERVED_PROJECTS = 3


@job
def nearest_adopting_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each small area's nearest adopting organisation, with no distance limit; break ties by lowest name."""
    centroids, locations = run_concurrently(
        spark,
        lambda: materialise(
            compute_area_centroids(read_shapes(spark, data_dir, "lsoa"))
        ),
        lambda: materialise(
            read_adopting_sites(spark, data_dir)
            .groupBy(*COORDINATE_COLUMNS)
            .agg(F.min("name").alias("name"))
        ),
    )
    nearest = join_nearest(centroids.select(*COORDINATE_COLUMNS).distinct(), locations)
    return centroids.join(nearest, COORDINATE_COLUMNS, "left").select(
        "lsoa_code", "name", "distance_km"
    )


@job
def underserved_areas(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = WALKING_KM,
    min_projects: int = WELL_SERVED_PROJECTS,
) -> DataFrame:
    """Count sites and adopted projects near each small area in deciles 1 to 3; flag areas below ``min_projects``."""
    areas = materialise(
        lsoa_gazetteer(spark, data_dir).filter(is_deprived(F.col("imd_decile")))
    )
    sites = read_sites(spark, data_dir)
    # Each location has one row with its site count and a null project, plus one row per adopted project.
    site_counts = sites.groupBy(*COORDINATE_COLUMNS).agg(F.count("*").alias("sites"))
    adoptions = (
        sites.join(read_adoptions(spark, data_dir), "name").drop("name").distinct()
    )
    sites_and_projects = site_counts.unionByName(adoptions, allowMissingColumns=True)
    nearby = join_within_radius(
        areas.select("lsoa_code", *COORDINATE_COLUMNS), sites_and_projects, radius_km
    )
    counts = nearby.groupBy("lsoa_code").agg(
        F.sum("sites").alias("sites"),
        F.count_distinct("project_name").alias("projects"),
    )
    area_coverage = (
        areas.select("lsoa_code", "imd_decile", "population")
        .join(counts, "lsoa_code", "left")
        .fillna(0, ["sites", "projects"])
    )
    return area_coverage.withColumn("underserved", F.col("projects") < min_projects)


@job
def site_catchment_profile(
    spark: SparkSession, data_dir: str, radius_km: float = CATCHMENT_KM
) -> DataFrame:
    """Count the small areas and residents within ``radius_km`` of each site.

    ``deprived_share`` is the fraction of residents in deciles 1 to 3, among those with a known decile.
    """
    sites = read_sites(spark, data_dir)
    population_with_decile = F.sum(
        F.when(F.col("imd_decile").isNotNull(), F.col("population"))
    )
    catchments = (
        join_within_radius(
            sites.select(*COORDINATE_COLUMNS).distinct(),
            lsoa_gazetteer(spark, data_dir),
            radius_km,
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            *_population_aggregates(),
            F.try_divide(_deprived_population(), population_with_decile).alias(
                "deprived_share"
            ),
        )
    )
    site_profiles = skew_join(sites, catchments, COORDINATE_COLUMNS, "left").fillna(
        0, ["areas", "population"]
    )
    return site_profiles.select(*SITE_KEY, "areas", "population", "deprived_share")


@job
def project_population_reach(
    spark: SparkSession, data_dir: str, radius_km: float = CATCHMENT_KM
) -> DataFrame:
    """Count the residents near each project's adopting sites, deduplicated across overlapping catchments."""
    adopting_sites = read_sites(spark, data_dir).join(
        read_adoptions(spark, data_dir), "name"
    )
    locations = materialise(
        adopting_sites.groupBy("project_name", *COORDINATE_COLUMNS).agg(
            F.count("*").alias("sites")
        )
    )
    reach = (
        join_within_radius(lsoa_gazetteer(spark, data_dir), locations, radius_km)
        .select("project_name", "lsoa_code", "population", "imd_decile")
        .distinct()
        .groupBy("project_name")
        .agg(
            *_population_aggregates(),
            _deprived_population().alias("deprived_population"),
        )
    )
    site_counts = locations.groupBy("project_name").agg(F.sum("sites").alias("sites"))
    return site_counts.join(reach, "project_name", "left").fillna(0)


@job
def hops_to_adopting_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adjacency hops from each small area to the nearest one with an adopted project, to find coverage gaps."""
    shapes = materialise(read_shapes(spark, data_dir, "lsoa"))
    locations = (
        read_adopting_sites(spark, data_dir).select(*COORDINATE_COLUMNS).distinct()
    )
    edges, source_areas = run_concurrently(
        spark,
        lambda: materialise(build_adjacency_links(shapes)),
        lambda: materialise(
            assign_points_to_areas(locations, shapes).select("area_code")
        ),
    )
    hop_counts = find_nearest_sources(edges, source_areas).toDF(
        "lsoa_code", "hops", "nearest_code"
    )
    return layer_codes(read_table(spark, data_dir, "boundary_features"), "lsoa").join(
        hop_counts, "lsoa_code", "left"
    )


def _population_aggregates() -> list[Column]:
    return [F.count("*").alias("areas"), F.sum("population").alias("population")]


def _deprived_population() -> Column:
    return F.sum(
        F.when(is_deprived(F.col("imd_decile")), F.col("population")).otherwise(0)
    )
