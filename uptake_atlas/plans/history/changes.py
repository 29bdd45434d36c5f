"""Changes in engagements between consecutive exports.

A portfolio's *drops* are its snapshots, one per distinct export time in its observations. Arrival order and duplicate
deliveries do not affect the results. Window partitions hold one row per drop, so they grow with time, not data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from uptake_atlas.plans.report.engagements import (
    ENGAGEMENT_KEY,
    extract_engagement_rows,
    build_observations,
    read_observations,
)
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import resolve_output_folder


@job
def monthly_drop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engagements ``added``, ``removed``, ``advanced`` or ``regressed`` in each drop since the previous one."""
    stage = F.col("stage_number")
    previous_stage = F.col("stage_before")
    null_stage = F.lit(None).cast("int")
    is_added = F.col("previous_drop").isNotNull() & previous_stage.isNull()
    current_change = (
        F.when(is_added, "added")
        .when(stage > previous_stage, "advanced")
        .when(stage < previous_stage, "regressed")
    )
    next_change = F.when(
        F.col("next_drop").isNotNull() & ~F.col("in_next_drop"), "removed"
    )

    # Each observation can emit a change for its own drop and a removal for the next.
    change_schema = "struct<exported_at: timestamp, change: string, stage_before: int, stage_after: int>"
    changes = F.array(
        F.struct("exported_at", current_change, previous_stage, stage).cast(
            change_schema
        ),
        F.struct("next_drop", next_change, stage, null_stage).cast(change_schema),
    )
    return (
        _read_timeline(spark, data_dir)
        .select(*ENGAGEMENT_KEY, F.inline(changes))
        .filter("change IS NOT NULL")
    )


@job
def stage_history_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the stage history (SCD Type 2): one row per run of consecutive drops that an engagement spent at one stage.

    ``valid_to`` is the portfolio's next drop after the period, or null if the period is still current.
    """
    period_start = F.when(
        ~F.col("stage_number").eqNullSafe(F.col("stage_before")), F.col("exported_at")
    )
    periods = (
        _read_timeline(spark, data_dir)
        .withColumn(
            "valid_from", F.max(period_start).over(_export_time_window(ENGAGEMENT_KEY))
        )
        .groupBy(*ENGAGEMENT_KEY, "valid_from")
        .agg(
            F.max_by("next_drop", "exported_at").alias("valid_to"),
            F.max("stage_number").alias("stage_number"),
            F.count("*").alias("drops"),
        )
    )
    return publish_table(
        periods, f"{resolve_output_folder(spark, out_dir)}/stage_history"
    )


@job
def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's stage transition counts and probabilities between observations, including self-transitions."""
    transitions = read_observations(spark, data_dir).select(
        "portfolio",
        F.col("stage_number").alias("from_stage"),
        F.lead("stage_number")
        .over(_export_time_window(ENGAGEMENT_KEY))
        .alias("to_stage"),
    )
    counts = (
        transitions.dropna()
        .groupBy(*transitions.columns)
        .agg(F.count("*").alias("transitions"))
    )
    from_stage_total = F.sum("transitions").over(
        Window.partitionBy("portfolio", "from_stage")
    )
    return counts.withColumn("probability", F.col("transitions") / from_stage_total)


def _read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations with their previous and next drops, ``stage_before`` (in the previous drop) and ``in_next_drop``."""
    history = read_table(spark, data_dir, "export_history")
    portfolio_window = _export_time_window(["portfolio"])
    engagement_window = _export_time_window(ENGAGEMENT_KEY)
    drops = (
        extract_engagement_rows(history)
        .select("portfolio", "exported_at")
        .distinct()
        .withColumn("previous_drop", F.lag("exported_at").over(portfolio_window))
        .withColumn("next_drop", F.lead("exported_at").over(portfolio_window))
    )
    in_previous_drop = F.lag("exported_at").over(engagement_window) == F.col(
        "previous_drop"
    )
    adjacent_drop_columns = {
        "stage_before": F.when(
            in_previous_drop, F.lag("stage_number").over(engagement_window)
        ),
        "in_next_drop": F.lead("exported_at")
        .over(engagement_window)
        .eqNullSafe(F.col("next_drop")),
    }
    return (
        build_observations(history)
        .join(drops, ["portfolio", "exported_at"])
        .withColumns(adjacent_drop_columns)
    )


def _export_time_window(partition_keys: list[str]) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy("exported_at")
