"""Parse project entities from the landed API responses.

Only responses with status 200 and a well-formed body are used. Duplicate projects within an entity
resolve to the entire latest record, ordered by fetch time, response ID, then position in the page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.operators.frames import spread
from uptake_atlas.operators.joins import suffix_shared_columns
from uptake_atlas.registry import job
from uptake_atlas.session import run_concurrently
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sources.odata import parse_entity_records, refused_responses
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import resolve_output_folder

PROJECT_ENTITY = "Project"
EXTENDED_ENTITY = "ProjectExtended"
DEFAULT_PROJECT_CODE = "PR000098"

# Record schema for each entity, and the mapping from API field names to column names.
RECORD_SCHEMAS = {
    PROJECT_ENTITY: "ProjectID bigint, ProjectCode string, ProjectName string",
    EXTENDED_ENTITY: "ProjectID bigint, ProjectName string, Note string",
}
FIELD_NAMES = {
    "ProjectID": "project_id",
    "ProjectCode": "project_code",
    "ProjectName": "project_name",
    "Note": "note",
}


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed responses, repartitioned to balance parsing across tasks."""
    return spread(read_table(spark, data_dir, "api_responses"), "response_id")


def entity_folder(out_dir: str, entity: str) -> str:
    """Return an entity's output folder. The name is escaped to prevent path traversal outside ``out_dir``."""
    escaped = re.sub(r"[^A-Za-z0-9]", lambda match: f"_{ord(match[0]):x}_", entity)
    return f"{out_dir}/entities/entity-{escaped}"


def extract_records(responses: DataFrame, entity: str) -> DataFrame:
    """Parse all records from the valid responses for one entity."""
    pages = responses.filter(F.col("entity") == entity)
    return parse_entity_records(pages, RECORD_SCHEMAS[entity]).withColumnsRenamed(
        FIELD_NAMES
    )


def recency_struct(*fields: str) -> Column:
    """Build a struct of the recency sort keys followed by ``fields``, so that ``max`` selects the latest record."""
    return F.struct("fetched_at", "response_id", "record_no", *fields)


def get_latest_records(responses: DataFrame, entity: str, *fields: str) -> DataFrame:
    """Return ``project_id`` and ``fields`` from each project's latest record in one entity."""
    records = extract_records(responses, entity).filter("project_id IS NOT NULL")
    latest = records.groupBy("project_id").agg(
        F.max(recency_struct(*fields)).alias("latest")
    )
    return latest.select("project_id", *(f"latest.{field}" for field in fields))


def join_entities(responses: DataFrame) -> DataFrame:
    """Full outer join the latest records of both entities on ``project_id``."""
    projects = get_latest_records(
        responses, PROJECT_ENTITY, "project_code", "project_name"
    )
    extended = get_latest_records(responses, EXTENDED_ENTITY, "project_name", "note")
    join_inputs = projects.withColumn("in_project", F.lit(True)), extended.withColumn(
        "in_extended", F.lit(True)
    )
    left, right = suffix_shared_columns(*join_inputs, "project_id", ("_prj", "_note"))
    joined = left.join(right, "project_id", "full").fillna(False)
    return joined.select(
        "project_id",
        "project_code",
        "project_name_prj",
        "project_name_note",
        "note",
        "in_project",
        "in_extended",
    )


@job
def load_project_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    entity: str = PROJECT_ENTITY,
    schema: str = RECORD_SCHEMAS[PROJECT_ENTITY],
    strict: bool = False,
) -> DataFrame:
    """Publish every project record as a typed table, and the failed or malformed responses as ``refused_responses``.

    Any other ``entity`` can be loaded with its own record ``schema``. With ``strict``, a failed request fails the job.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if entity != PROJECT_ENTITY:
        out_dir = entity_folder(out_dir, entity)
    responses = read_responses(spark, data_dir).filter(F.col("entity") == entity)
    records = parse_entity_records(
        responses.drop("entity", "fetched_at"), schema, strict
    ).withColumnsRenamed(FIELD_NAMES)
    published, _ = run_concurrently(
        spark,
        lambda: publish_table(records, f"{out_dir}/project_records"),
        lambda: publish_table(
            refused_responses(responses), f"{out_dir}/refused_responses"
        ),
    )
    return published


@job
def join_project_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join projects to their extension records, and publish failed or malformed responses as ``refused_responses``."""
    responses = read_responses(spark, data_dir)
    publish_table(
        refused_responses(responses),
        f"{resolve_output_folder(spark, out_dir)}/refused_responses",
    )
    return join_entities(responses)


@job
def lookup_project_code(
    spark: SparkSession, data_dir: str, project_code: str = DEFAULT_PROJECT_CODE
) -> DataFrame:
    """Return the projects whose latest code exactly matches ``project_code``, with their notes."""
    matches = join_entities(read_responses(spark, data_dir)).filter(
        F.col("project_code") == project_code
    )
    return matches.select(
        "project_id",
        "project_code",
        F.col("project_name_prj").alias("project_name"),
        "note",
    )


@job
def reconcile_api_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each project name is in the API, the exports or both, ignoring case and surrounding spaces."""
    join_key = F.lower(F.trim("project_name")).alias("project_key")
    api_counts = (
        get_latest_records(
            read_responses(spark, data_dir), PROJECT_ENTITY, "project_name"
        )
        .groupBy(join_key)
        .agg(
            F.min("project_id").alias("project_id"), F.count("*").alias("api_projects")
        )
    )
    raw_name_counts = (
        read_table(spark, data_dir, "portfolio_exports").groupBy("project_name").count()
    )
    export_counts = raw_name_counts.groupBy(join_key).agg(
        F.sum("count").alias("export_rows")
    )
    in_api = F.col("api_projects") > 0
    in_exports = F.col("export_rows") > 0
    status = (
        F.when(in_api & in_exports, "both")
        .when(in_api, "api_only")
        .otherwise("export_only")
    )
    joined = api_counts.join(export_counts, "project_key", "full").filter(
        "project_key != ''"
    )
    return joined.fillna(0, ["api_projects", "export_rows"]).withColumn(
        "status", status
    )
