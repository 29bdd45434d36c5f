"""Engagement counts aggregated by the areas where organisations are located."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import union_by_name
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.plans.areas.gazetteer import (
    compute_area_centroids,
    read_deciles,
    read_populations,
    read_shapes,
)
from uptake_atlas.plans.coverage.sites import assign_points_to_areas, read_sites
from uptake_atlas.plans.report.engagements import (
    engagement_aggregates,
    read_engagements,
)
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table

ROLLUP_LEVELS = ("la", "ics")

_AREA_KEY = ["layer", "area_code"]
_MEMBER_KEY = ["is_organisation", "member"]
_TOTAL_COLUMNS = ("organisations", "engagements", "adopted", "population")


@job
def area_project_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations, engagements and adoptions per authority and region, with engagements per 100,000 residents.

    An organisation is counted once in every area where it has a site. A small area's population is
    assigned to the area that contains its centroid.
    """
    members = _read_area_members(spark, data_dir)
    engagement_counts = (
        read_engagements(spark, data_dir).groupBy("name").agg(*engagement_aggregates())
    )
    member_metrics = _union_members(
        engagement_counts, read_populations(spark, data_dir)
    )
    joined = members.join(member_metrics, _MEMBER_KEY, "left").withColumn(
        "organisations", F.col("is_organisation").cast("int")
    )

    boundaries = read_table(spark, data_dir, "boundary_features")
    all_areas = (
        boundaries.filter(F.col("layer").isin(*ROLLUP_LEVELS))
        .select(*_AREA_KEY)
        .dropna()
    )
    return (
        union_by_name([joined, all_areas])
        .groupBy(F.col("layer").alias("level"), "area_code")
        .agg(*(F.sum(column).alias(column) for column in _TOTAL_COLUMNS))
        .fillna(0)
        .withColumn(
            "per_100k", F.try_divide(100_000 * F.col("engagements"), "population")
        )
    )


@job
def adoption_by_deprivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's adoption rate by the deprivation decile of its organisations' sites.

    An organisation is assigned the most deprived decile among its sites, or 0 if none is known.
    """
    site_areas = assign_points_to_areas(
        read_sites(spark, data_dir), read_shapes(spark, data_dir, "lsoa")
    )
    site_deciles = skew_join(
        site_areas,
        read_deciles(spark, data_dir).toDF("area_code", "imd_decile"),
        "area_code",
    )
    organisation_deciles = site_deciles.groupBy("name").agg(
        F.min("imd_decile").alias("imd_decile")
    )
    engagement_counts = (
        read_engagements(spark, data_dir)
        .groupBy("portfolio", "name")
        .agg(*engagement_aggregates())
    )
    return (
        skew_join(engagement_counts, organisation_deciles, "name", "left")
        .fillna(0, ["imd_decile"])
        .groupBy("portfolio", "imd_decile")
        .agg(
            F.count("*").alias("organisations"),
            F.sum("engagements").alias("engagements"),
            F.sum("adopted").alias("adopted"),
        )
        .withColumn("adoption_rate", F.col("adopted") / F.col("engagements"))
    )


def _read_area_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's organisations and small areas, using one spatial join so boundaries are indexed once."""
    points = _union_members(
        read_sites(spark, data_dir),
        compute_area_centroids(read_shapes(spark, data_dir, "lsoa")),
    )
    return (
        assign_points_to_areas(points, read_shapes(spark, data_dir, *ROLLUP_LEVELS))
        .select(*_MEMBER_KEY, *_AREA_KEY)
        .distinct()
    )


def _union_members(organisations: DataFrame, small_areas: DataFrame) -> DataFrame:
    """Union rows keyed by ``name`` and rows keyed by ``lsoa_code`` under the composite key ``_MEMBER_KEY``."""
    by_name = organisations.withColumnRenamed("name", "member").withColumn(
        "is_organisation", F.lit(True)
    )
    by_code = small_areas.withColumnRenamed("lsoa_code", "member").withColumn(
        "is_organisation", F.lit(False)
    )
    return union_by_name([by_name, by_code])
