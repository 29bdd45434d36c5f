"""Streaming upserts into the project table from landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.plans.projects.entities import (
    PROJECT_ENTITY,
    recency_struct,
    extract_records,
)
from uptake_atlas.registry import job
from uptake_atlas.sinks.stores import MergedTable
from uptake_atlas.sources.odata import refused_responses
from uptake_atlas.sources.tables import SCHEMAS, stream_table
from uptake_atlas.streaming.runner import FILES_PER_BATCH, process_available_batches
from uptake_atlas.workspace import resolve_output_folder

_SCHEMA = (
    "project_id bigint, first_fetched_at timestamp, latest struct<"
    "fetched_at: timestamp, response_id: bigint, record_no: bigint, project_code: string, project_name: string>"
)


@job
def stream_project_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest record and first fetch time for each project.

    A late-arriving older response never overwrites a newer one, and projects missing from a page are
    not deleted. Failed and malformed responses are quarantined; see :func:`open_rejected_pages_table`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    job_dir = f"{out_dir}/projects"
    rejected_pages = open_rejected_pages_table(spark, out_dir)
    merge_exprs = [
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("latest").alias("latest"),
    ]
    projects = MergedTable(
        spark, f"{job_dir}/table", _SCHEMA, ["project_id"], merge_exprs
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_pages.upsert(
            refused_responses(batch_df).dropDuplicates(rejected_pages.keys), batch_id
        )
        records = (
            extract_records(batch_df, PROJECT_ENTITY)
            .filter("project_id IS NOT NULL")
            .withColumns(
                {
                    "first_fetched_at": F.col("fetched_at"),
                    "latest": recency_struct("project_code", "project_name"),
                }
            )
        )
        projects.upsert(records.groupBy("project_id").agg(*merge_exprs), batch_id)

    process_available_batches(
        stream_table(spark, data_dir, "api_responses", files_per_batch),
        job_dir,
        write_batch,
    )
    latest = projects.rows().select("*", "latest.*")
    return latest.select(
        "project_id", "project_code", "project_name", "fetched_at", "first_fetched_at"
    )


def open_rejected_pages_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Open the table of responses rejected by :func:`stream_project_upserts`, with their status and reason."""
    schema = f"{SCHEMAS['api_responses']}, reason string"
    return MergedTable(spark, f"{out_dir}/projects/refused", schema, ["response_id"])
