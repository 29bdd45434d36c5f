"""Engagement milestones computed with a stateful streaming aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.dates import add_days
from uptake_atlas.functions.stages import ADOPTION_STAGE, is_adopted
from uptake_atlas.plans.report.engagements import (
    ENGAGEMENT_KEY,
    extract_engagement_rows,
)
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import stream_table
from uptake_atlas.streaming.runner import FILES_PER_BATCH, upsert_stream
from uptake_atlas.workspace import resolve_output_folder

STALLED_AFTER_DAYS = 180


def engagement_milestones(history: DataFrame) -> DataFrame:
    """Compute milestones for each engagement from a batch or streaming DataFrame of export rows.

    A later row can raise the stage of an export that was already processed, so the state holds each
    engagement's distinct observations: about one per monthly export.
    """
    sorted_observations = F.sort_array(
        F.collect_set(F.struct("exported_at", "stage_number"))
    )
    engagements = (
        extract_engagement_rows(history)
        .groupBy(*ENGAGEMENT_KEY)
        .agg(sorted_observations.alias("sightings"))
    )

    def is_max_stage_in_export(observation: Column, index: Column) -> Column:
        return ~observation.exported_at.eqNullSafe(
            F.get("sightings", index + 1).exported_at
        )

    observations = F.col("observed")
    first = observations[0]
    last = F.element_at(observations, -1)
    first_adoption = F.get(
        F.filter(
            observations, lambda observation: is_adopted(observation.stage_number)
        ),
        0,
    )
    is_stalled = (
        (
            F.array_min(observations.stage_number)
            == F.array_max(observations.stage_number)
        )
        & (last.stage_number < ADOPTION_STAGE)
        & (last.exported_at >= add_days(first.exported_at, STALLED_AFTER_DAYS))
    )
    return engagements.withColumn(
        "observed", F.filter("sightings", is_max_stage_in_export)
    ).select(
        *ENGAGEMENT_KEY,
        first.exported_at.alias("first_seen"),
        last.exported_at.alias("last_seen"),
        last.stage_number.alias("latest_stage"),
        first_adoption.exported_at.alias("adopted_at"),
        is_stalled.alias("stalled"),
    )


@job
def stream_engagement_milestones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each engagement's first and last seen times, latest stage and first adoption time.

    An engagement is flagged as ``stalled`` if it has only ever had one stage, below adoption, for 180 days or more.
    """
    updates = engagement_milestones(
        stream_table(spark, data_dir, "export_history", files_per_batch)
    )
    return upsert_stream(
        updates,
        f"{resolve_output_folder(spark, out_dir)}/engagement_milestones",
        ENGAGEMENT_KEY,
    )
