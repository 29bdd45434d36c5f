"""Engagements and observations, the two grains used by the analyses.

An *engagement* is one organisation working on one project of one portfolio. An *observation* is a
snapshot of an engagement in one monthly export. Duplicates within an export resolve to the highest stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import current_spelling, extract_portfolio
from uptake_atlas.functions.stages import is_adopted, stage_number
from uptake_atlas.sources.tables import read_table

PROJECT_KEY = ["portfolio", "project_name"]
ENGAGEMENT_KEY = ["portfolio", "name", "project_name"]


def extract_engagement_rows(exports: DataFrame) -> DataFrame:
    """Keep export rows that have both an organisation and a project, adding ``portfolio`` and ``stage_number``."""
    derived_columns = {
        "portfolio": extract_portfolio("file_name"),
        "name": current_spelling("name"),
        "stage_number": stage_number("stage"),
    }
    return exports.filter("name IS NOT NULL AND project_name IS NOT NULL").withColumns(
        derived_columns
    )


def engagements(exports: DataFrame) -> DataFrame:
    """Return one row per engagement, with its highest ``stage_number``."""
    return (
        extract_engagement_rows(exports)
        .groupBy(*ENGAGEMENT_KEY)
        .agg(F.max("stage_number").alias("stage_number"))
    )


def build_observations(history: DataFrame) -> DataFrame:
    """Return one row per engagement and ``exported_at``, with its highest ``stage_number``."""
    return (
        extract_engagement_rows(history)
        .groupBy(*ENGAGEMENT_KEY, "exported_at")
        .agg(F.max("stage_number").alias("stage_number"))
    )


def engagement_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``engagements`` and ``adopted`` counts over engagements or observations."""
    return [
        F.count("*").alias("engagements"),
        F.count_if(is_adopted(F.col("stage_number"))).alias("adopted"),
    ]


def read_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read engagements from the current exports."""
    return engagements(read_table(spark, data_dir, "portfolio_exports"))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations from the export history."""
    return build_observations(read_table(spark, data_dir, "export_history"))


def read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``(name, project_name)`` pairs in the current exports, across portfolios and stages."""
    return (
        extract_engagement_rows(read_table(spark, data_dir, "portfolio_exports"))
        .select("name", "project_name")
        .distinct()
    )
