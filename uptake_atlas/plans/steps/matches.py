"""Intermediate steps that match report rows to organisations, regions, projects and portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions import measures
from uptake_atlas.plans.dashboards.organisations import (
    match_report_names,
    classify_points,
    count_rows_by_name,
    join_counts_to_locations,
    match_and_combine,
    match_organisation_names,
    build_organisation_lists,
    build_project_lists,
    with_project_lists,
)
from uptake_atlas.plans.dashboards.projects import read_markers, read_portfolio_projects
from uptake_atlas.plans.dashboards.regions import (
    REGION_COUNT_CAP,
    read_region_counts,
    region_features,
)
from uptake_atlas.plans.dashboards.settings import (
    DEFAULT_DASHBOARD_SETTINGS,
    DashboardSettings,
)
from uptake_atlas.plans.report.combine import read_report
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table, read_tables
from uptake_atlas.workspace import materialise


@job
def count_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per name in the combined report, before region prefixes are normalised."""
    return count_rows_by_name(read_report(spark, data_dir))


@job
def join_org_counts(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Join the organisation list to the counts, keeping organisations with no projects and unlisted names."""
    return join_counts_to_locations(
        read_report(spark, data_dir),
        read_table(spark, data_dir, "organisations"),
        settings,
    )


@job
def equal_width_class(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the project count range and number of organisation points in each equal-width colour bin."""
    points = classify_points(materialise(join_org_counts(spark, data_dir, settings)))
    return points.groupBy("count_class").agg(
        F.min("project_count").alias("lowest"),
        F.max("project_count").alias("highest"),
        F.count("*").alias("points"),
    )


@job
def match_org_reports(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Match each organisation to the report names that contribute to its project list."""
    return match_organisation_names(
        *read_tables(spark, data_dir, "portfolio_exports", "organisations"), settings
    )


@job
def list_projects(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Build the project list for every organisation that has projects."""
    exports, organisations = read_tables(
        spark, data_dir, "portfolio_exports", "organisations"
    )
    return build_organisation_lists(
        *match_and_combine(exports, organisations, settings), settings
    )


@job
def attach_project_lists(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Add a project list to every region location, including those that have no boundary and so are never drawn."""
    locations = read_table(spark, data_dir, "ics_locations")
    report = read_report(spark, data_dir)
    name_matches = match_report_names(locations, report, settings.organisation_match)
    return with_project_lists(locations, build_project_lists(name_matches, report))


@job
def match_project_sites(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Count each project's markers by matched project name."""
    return (
        read_markers(spark, data_dir, settings)
        .groupBy("project", "project_name")
        .agg(F.count("*").alias("markers"))
    )


@job
def match_portfolio_projects(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the projects matched to each portfolio."""
    return read_portfolio_projects(spark, data_dir, settings)


@job
def recode_values(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the region boundary features with names recoded to match the exports."""
    features = region_features(
        read_table(spark, data_dir, "boundary_features"), settings
    )
    return features.select("feature_id", "area_code", "area_name")


@job
def semi_join_ics(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the in-scope region features: those whose name matches an ICS location."""
    boundaries, locations = read_tables(
        spark, data_dir, "boundary_features", "ics_locations"
    )
    in_scope = region_features(boundaries, settings).join(
        locations, F.col("area_name") == F.col("name"), "left_semi"
    )
    return in_scope.select("feature_id", "area_code", "area_name")


@job
def join_ics_attributes(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the in-scope regions with their counts and map coordinates."""
    return read_region_counts(spark, data_dir, settings)


@job
def capped_max(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Compute the upper bound of the region colour scale."""
    upper_bound = measures.capped_max("project_count", REGION_COUNT_CAP)
    return read_region_counts(spark, data_dir, settings).agg(upper_bound.alias("top"))
