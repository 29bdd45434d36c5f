"""Project co-occurrence and organisation similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.similarity import find_cooccurring_items, find_similar_sets
from uptake_atlas.plans.report.engagements import read_memberships
from uptake_atlas.registry import job
from uptake_atlas.workspace import materialise

MIN_SHARED_ORGANISATIONS = 5
MIN_PEER_PROJECTS = 5
MIN_PEER_JACCARD = Fraction(7, 10)


@job
def project_cooccurrence(
    spark: SparkSession, data_dir: str, min_shared: int = MIN_SHARED_ORGANISATIONS
) -> DataFrame:
    """Return project pairs that share at least ``min_shared`` organisations, with their Jaccard index and lift."""
    memberships = materialise(read_memberships(spark, data_dir).toDF("owner", "item"))
    organisation_count = memberships.agg(F.count_distinct("owner")).scalar()
    shared, count_a, count_b = (
        F.col(name).cast("double") for name in ("shared", "owners_a", "owners_b")
    )
    return find_cooccurring_items(memberships, min_shared).select(
        F.col("item_a").alias("project_a"),
        F.col("item_b").alias("project_b"),
        "shared",
        (shared / (count_a + count_b - shared)).alias("jaccard"),
        (shared * organisation_count / (count_a * count_b)).alias("lift"),
    )


@job
def similar_organisations(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = MIN_PEER_JACCARD,
    min_projects: int = MIN_PEER_PROJECTS,
) -> DataFrame:
    """Return all organisation pairs whose project sets meet the Jaccard threshold, using an exact similarity join."""
    memberships = materialise(read_memberships(spark, data_dir).toDF("owner", "item"))
    return find_similar_sets(memberships, min_jaccard, min_projects).toDF(
        "name_a", "name_b", "shared", "jaccard"
    )
