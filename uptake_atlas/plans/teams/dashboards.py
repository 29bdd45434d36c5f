"""Per-team summaries, map layers and dashboards, published under ``teams`` for lookup by folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import current_spelling
from uptake_atlas.plans.dashboards.organisations import (
    join_counts_to_locations,
    match_organisation_names,
    build_project_lists,
    with_project_lists,
)
from uptake_atlas.plans.dashboards.overall import (
    LAYER,
    PROFILE_TABLES,
    VIEW_COLUMNS,
    map_layers,
)
from uptake_atlas.plans.dashboards.settings import (
    DEFAULT_DASHBOARD_SETTINGS,
    DashboardSettings,
)
from uptake_atlas.plans.dashboards.views import ViewBuild, describe_datasets
from uptake_atlas.plans.organisations.files import read_organisation_files
from uptake_atlas.plans.teams.stores import FEATURE_KEY, team_features, team_reports
from uptake_atlas.registry import job
from uptake_atlas.session import run_concurrently
from uptake_atlas.sinks.datasets import publish_csv, publish_table
from uptake_atlas.sources.tables import read_table, read_tables
from uptake_atlas.workspace import materialise, resolve_output_folder

_DETAIL_COLUMNS = ("postcode", "extras")
_SHARED_TABLES = [name for name in PROFILE_TABLES if name != "boundary_features"]


@job
def folder_organisation_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Build each team's organisation summary directly from its exports and organisation file.

    The result includes the file's postcodes, and its unrecognised columns as ``extras``. A malformed file contributes
    no rows and is published with its rejection reason.
    """
    teams_dir = _teams_dir(spark, out_dir)
    steps = (
        partial(reader, spark, data_dir, teams_dir)
        for reader in (_read_numbered_reports, _read_team_organisations)
    )
    report, organisations = run_concurrently(spark, *steps)
    project_lists = build_project_lists(
        match_organisation_names(report, organisations, settings), report
    )
    summary = with_project_lists(
        join_counts_to_locations(report, organisations, settings, _DETAIL_COLUMNS),
        project_lists,
    )
    return summary.select(
        "folder",
        "name",
        "postcode",
        "latitude",
        "longitude",
        "project_count",
        "projects",
        "extras",
    )


@job
def folder_map_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Publish each team's seven map layers, joining each value to its feature's geometry from the boundary store.

    Colour classes are computed per folder. Features without a valid geometry keep their values.
    """
    teams_dir = _teams_dir(spark, out_dir)
    report, tables = _read_inputs(spark, data_dir, teams_dir)
    layers = map_layers(
        tables,
        join_counts_to_locations(report, tables["organisations"], settings),
        settings,
        FEATURE_KEY,
    )
    published = _publish_layers(tables["boundary_features"], teams_dir, layers)
    return published.select(
        "folder", *VIEW_COLUMNS, "file_id", "feature_no", F.hex("wkb").alias("wkb_hex")
    )


@job
def generate_folder_dashboards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Build the nine dashboard datasets for every team from its raw files, and return the size of each as published.

    Malformed or missing files do not fail the job. It can be rerun to completion after an interruption at any point.
    """
    teams_dir = _teams_dir(spark, out_dir)
    report, tables = _read_inputs(spark, data_dir, teams_dir)
    publish_layers = partial(_publish_layers, tables["boundary_features"], teams_dir)
    views, _ = run_concurrently(
        spark,
        ViewBuild(
            report,
            tables,
            teams_dir,
            settings,
            publish_layers,
            FEATURE_KEY,
            _DETAIL_COLUMNS,
        ).publish,
        lambda: publish_csv(
            report.withColumnRenamed("row_seq", "record_no"),
            f"{teams_dir}/combined_report",
        ),
    )
    folders = read_table(spark, data_dir, "data_files").select("folder").distinct()
    return describe_datasets({"combined_report": report, **views}, folders)


def _teams_dir(spark: SparkSession, out_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, out_dir)}/teams"


def _read_inputs(
    spark: SparkSession, data_dir: str, teams_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the team reports and the other dashboard input tables. The statistics tables are shared by all folders."""
    tables = dict(zip(_SHARED_TABLES, read_tables(spark, data_dir, *_SHARED_TABLES)))
    steps = (
        partial(reader, spark, data_dir, teams_dir)
        for reader in (_read_numbered_reports, _read_team_organisations, team_features)
    )
    report, tables["organisations"], tables["boundary_features"] = run_concurrently(
        spark, *steps
    )
    return report, tables


def _read_numbered_reports(
    spark: SparkSession, data_dir: str, teams_dir: str
) -> DataFrame:
    return team_reports(spark, data_dir, teams_dir).withColumnRenamed(
        "record_no", "row_seq"
    )


def _read_team_organisations(
    spark: SparkSession, data_dir: str, teams_dir: str
) -> DataFrame:
    organisations = read_organisation_files(spark, data_dir, teams_dir)
    return materialise(
        organisations.withColumn("postcode", current_spelling("postcode"))
    )


def _publish_layers(
    features: DataFrame, teams_dir: str, layers: DataFrame
) -> DataFrame:
    layers_with_geometry = layers.join(
        features.select(*FEATURE_KEY, "wkb"), FEATURE_KEY
    )
    return publish_table(
        layers_with_geometry, f"{teams_dir}/map_layers", selector=["folder", *LAYER]
    )
