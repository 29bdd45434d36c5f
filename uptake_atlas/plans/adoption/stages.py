"""Aggregations of current engagements by adoption stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake_atlas.functions.stages import (
    DECISION_STAGE,
    LAST_STAGE,
    NO_MARKER,
    STAGE_LABELS,
    YES_MARKER,
)
from uptake_atlas.operators.joins import with_group_total
from uptake_atlas.plans.report.combine import filter_named_rows, prepared_report
from uptake_atlas.plans.report.engagements import (
    PROJECT_KEY,
    engagement_aggregates,
    read_engagements,
)
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table

ALL_PORTFOLIOS = "*"
ALL_STAGES = -1
TOP_PROJECTS = 5

# Aggregation level labels, indexed by Spark's grouping ID over (portfolio, stage_number).
_GROUPING_LEVELS = ["portfolio_stage", "portfolio", "stage", "all"]


@job
def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each project's engagements at, and at or beyond, stages 0 to 7, with conversion from the previous stage."""
    engagements = read_engagements(spark, data_dir).filter(
        F.col("stage_number") <= LAST_STAGE
    )
    counts = engagements.groupBy(*PROJECT_KEY).agg(
        F.array(*_stage_counts()).alias("counts")
    )
    stages = counts.select(
        *PROJECT_KEY, F.posexplode("counts").alias("stage_number", "at_stage")
    )
    stage_desc_window = Window.partitionBy(*PROJECT_KEY).orderBy(F.desc("stage_number"))
    funnel = stages.withColumn("reached", F.sum("at_stage").over(stage_desc_window))
    return funnel.withColumn(
        "conversion", F.try_divide("reached", F.lead("reached").over(stage_desc_window))
    )


@job
def portfolio_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact engagement, organisation and project counts by portfolio and stage, with subtotals and a total."""
    # Pre-aggregate to one row per organisation or project in each cell, so the grouping sets expand far fewer rows.
    members = read_engagements(spark, data_dir).selectExpr(
        "portfolio",
        "stage_number",
        "stack(2, false, name, '', true, project_name, portfolio) AS (is_project, member, owner)",
    )
    member_counts = members.groupBy(*members.columns).agg(
        F.count("*").alias("engagements")
    )
    member_key = ["is_project", "member", "owner"]
    groupings = [["portfolio", "stage_number"], ["portfolio"], ["stage_number"], []]
    level = F.lit(_GROUPING_LEVELS)[
        F.grouping("portfolio") * 2 + F.grouping("stage_number")
    ]
    cube = member_counts.groupingSets(
        [[*grouping, *member_key] for grouping in groupings], *members.columns
    ).agg(level.alias("level"), F.sum("engagements").alias("engagements"))
    is_project = F.col("is_project")
    totals = cube.groupBy("level", "portfolio", "stage_number").agg(
        F.sum(F.when(is_project, F.col("engagements"))).alias("engagements"),
        F.count_if(~is_project).alias("organisations"),
        F.count_if(is_project).alias("projects"),
    )
    return totals.fillna({"portfolio": ALL_PORTFOLIOS, "stage_number": ALL_STAGES})


@job
def organisation_stage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each organisation's projects per stage and distinct portfolios, including those with no engagements."""
    counts = (
        read_engagements(spark, data_dir)
        .groupBy("name")
        .agg(
            *(
                count.alias(f"stage_{stage}")
                for stage, count in enumerate(_stage_counts())
            ),
            F.count_if(F.col("stage_number") > LAST_STAGE).alias("stage_other"),
            F.count("*").alias("total"),
            F.count_distinct("portfolio").alias("portfolios"),
        )
    )
    organisations = (
        filter_named_rows(read_table(spark, data_dir, "organisations"))
        .select("name")
        .distinct()
    )
    return counts.join(organisations, "name", "full").fillna(0)


@job
def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each portfolio's decisions by outcome (``yes``, ``no`` or ``unclear``) and reason, with their shares."""
    interest = F.col("interest")
    outcome = (
        F.when(interest.contains(NO_MARKER), "no")
        .when(interest.contains(YES_MARKER), "yes")
        .otherwise("unclear")
    )
    reason = F.regexp_extract(interest, "(?s) - (.*)", 1)
    counts = (
        prepared_report(spark, data_dir)
        .filter(F.col("stage_number") == DECISION_STAGE)
        .groupBy("portfolio", outcome.alias("outcome"), reason.alias("reason"))
        .agg(F.count("*").alias("decisions"))
    )
    return with_group_total(counts, ["portfolio"], "decisions").selectExpr(
        *counts.columns, "decisions / total AS share"
    )


@job
def top_projects_per_portfolio(
    spark: SparkSession, data_dir: str, top: int = TOP_PROJECTS
) -> DataFrame:
    """Return each portfolio's most adopted projects, breaking ties by most engagements, then by name ascending."""
    counts = (
        read_engagements(spark, data_dir)
        .groupBy(*PROJECT_KEY)
        .agg(*engagement_aggregates())
    )
    rank_window = Window.partitionBy("portfolio").orderBy(
        F.desc("adopted"), F.desc("engagements"), "project_name"
    )
    ranked = counts.select(
        "portfolio",
        F.row_number().over(rank_window).alias("position"),
        "project_name",
        "adopted",
        "engagements",
    )
    return ranked.filter(F.col("position") <= top)


def _stage_counts() -> list[Column]:
    return [F.count_if(F.col("stage_number") == stage) for stage in STAGE_LABELS]
