"""Summaries of the in-scope health regions and the projects recorded under their names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import current_spelling
from uptake_atlas.functions.patterns import is_literal_pattern, is_valid_pattern
from uptake_atlas.operators.frames import (
    one_hot_encode,
    scope_columns,
    with_global_aggregate,
)
from uptake_atlas.operators.matching import MatchMode
from uptake_atlas.plans.dashboards.organisations import (
    LISTED_COLUMNS,
    concat_projects_by_name,
    join_counts_to_locations,
    with_project_lists,
)
from uptake_atlas.plans.dashboards.settings import (
    DEFAULT_DASHBOARD_SETTINGS,
    DashboardSettings,
)
from uptake_atlas.plans.report.combine import (
    combine_exports,
    prepared_report,
    normalise_region_prefixes,
)
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sources.tables import read_tables
from uptake_atlas.workspace import materialise, resolve_output_folder

# The region colour scale is capped at this project count.
REGION_COUNT_CAP = 8
REGION_COLUMNS = ("name", "project_count", "longitude", "latitude")
DEFAULT_SEARCH = "^ICS: |Trust (North|South)"

_INPUT_TABLES = (
    "boundary_features",
    "ics_locations",
    "portfolio_exports",
    "organisations",
)


def region_features(
    boundaries: DataFrame, settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS
) -> DataFrame:
    """Return the region boundary features, with ``area_name`` mapped to the spelling used in the exports."""
    return boundaries.filter("layer = 'ics'").replace(
        dict(settings.region_aliases), subset=["area_name"]
    )


def regions_in_scope(
    boundaries: DataFrame,
    locations: DataFrame,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Join region features to locations by name, returning ``(name, *id_columns, longitude, latitude)`` for each pair."""
    names = region_features(boundaries, settings).select(
        F.col("area_name").alias("name"), *id_columns
    )
    return names.join(locations.select("name", "longitude", "latitude"), "name")


def join_region_locations(
    summary: DataFrame,
    boundaries: DataFrame,
    locations: DataFrame,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Filter an organisation summary to the in-scope regions, replacing its coordinates with the region locations."""
    scope = scope_columns(summary)
    regions = regions_in_scope(boundaries, locations, settings, scope)
    joined = summary.drop("latitude", "longitude").join(regions, ["name", *scope])
    return joined.select(
        *scope, *REGION_COLUMNS, *{"projects"}.intersection(summary.columns)
    )


def summarise_located_regions(
    locations: DataFrame,
    exports: DataFrame,
    organisations: DataFrame,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Summarise the regions in ``locations``, without project lists. Only their own export rows are shuffled."""
    return join_counts_to_locations(
        combine_exports(_filter_by_location_names(exports, locations)),
        _filter_by_location_names(organisations, locations),
        settings,
    )


def highlight_regions(summary: DataFrame) -> DataFrame:
    """Repeat the full region summary for each selectable region, flagging the selected one.

    Output size is quadratic in the regions per map, a short, manually maintained list that does not grow with the exports.
    """
    exploded = with_global_aggregate(
        summary, "names", summary, F.collect_set("name")
    ).withColumn("selected", F.explode("names"))
    is_selected_expr = "int(name = selected) AS is_selected"
    return exploded.selectExpr(
        *scope_columns(summary),
        "selected",
        "name",
        is_selected_expr,
        "project_count",
        "projects",
    )


def read_region_counts(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the region summary without project lists."""
    boundaries, locations, exports, organisations = read_tables(
        spark, data_dir, *_INPUT_TABLES
    )
    return join_region_locations(
        summarise_located_regions(locations, exports, organisations, settings),
        boundaries,
        locations,
        settings,
    )


@job
def ics_summary(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return each health region's project count, project list and coordinates.

    This covers rows recorded under the region's own name; ``area_project_rollup`` covers the
    organisations inside it. The exports are scanned once and filtered against the small set of region locations.
    """
    boundaries, locations, exports, organisations = read_tables(
        spark, data_dir, *_INPUT_TABLES
    )
    match_mode = MatchMode(settings.organisation_match)
    name = current_spelling("name")
    patterns = locations.dropna(subset="name").select(
        _to_pattern_struct(F.col("name")).alias("pattern")
    )
    regions = patterns.agg(F.collect_set("pattern")).scalar()
    matches_any_region = F.exists(
        "regions",
        lambda region: (region["name"] == name)
        | _region_matches_name(region, name, match_mode),
    )
    region_exports = (
        exports.withColumn("regions", regions)
        .filter(matches_any_region)
        .drop("regions")
    )
    report = materialise(combine_exports(region_exports).select(*LISTED_COLUMNS))

    matching_regions = F.filter(
        "regions",
        lambda region: _region_matches_name(region, F.col("name"), match_mode),
    )["name"]
    project_rows = (
        normalise_region_prefixes(report)
        .filter("project_name IS NOT NULL")
        .withColumn("regions", regions)
    )
    project_lists = concat_projects_by_name(
        project_rows.withColumn("name", F.explode(matching_regions))
    )
    counts = join_counts_to_locations(
        report, _filter_by_location_names(organisations, locations), settings
    )
    return with_project_lists(
        join_region_locations(counts, boundaries, locations, settings), project_lists
    )


@job
def ics_highlight(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Build the region selector's table: all regions for each selectable region, with the selected one flagged."""
    return highlight_regions(materialise(ics_summary(spark, data_dir, settings)))


@job
def ics_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Publish the region counts one-hot encoded by region, and return them with the encoding as a comma-separated string."""
    counts = materialise(
        read_region_counts(spark, data_dir, settings).select("name", "project_count")
    )
    publish_table(
        one_hot_encode(counts, "name"),
        f"{resolve_output_folder(spark, out_dir)}/ics_indicators",
    )
    with_names = with_global_aggregate(
        counts, "names", counts, F.sort_array(F.collect_set("name"))
    )
    position = F.array_position("names", F.col("name")).cast("int")
    indicators = F.concat(
        F.repeat(F.lit("0,"), position - 1),
        F.lit("1"),
        F.repeat(F.lit(",0"), F.size("names") - position),
    )
    return with_names.select(*counts.columns, indicators.alias("indicators"))


@job
def search_region_projects(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_SEARCH
) -> DataFrame:
    """Return the projects of all organisations whose name contains a match for the regular expression ``pattern``."""
    matched_rows = prepared_report(spark, data_dir).filter(F.col("name").rlike(pattern))
    return matched_rows.select("row_seq", "name", "project_name")


def _to_pattern_struct(name: Column) -> Column:
    return F.struct(
        name.alias("name"),
        is_literal_pattern(name).alias("plain"),
        is_valid_pattern(name).alias("valid"),
    )


def _region_matches_name(
    region: Column, report_name: Column, match_mode: MatchMode
) -> Column:
    """Return whether ``report_name`` matches the region's name under ``match_mode``."""
    pattern = region["name"]
    regex_match = F.when(region.plain, report_name.contains(pattern)).when(
        region.valid, F.rlike(report_name, pattern)
    )
    predicates = {
        MatchMode.EXACT: report_name == pattern,
        MatchMode.PREFIX: report_name.startswith(pattern),
        MatchMode.CONTAINS: report_name.contains(pattern),
        MatchMode.REGEX: regex_match,
    }
    return predicates[match_mode]


def _filter_by_location_names(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Keep the rows whose name, normalised to its current spelling, appears in ``locations``."""
    location_names = locations.select(F.col("name").alias("wanted"))
    return df.join(
        location_names, current_spelling("name") == F.col("wanted"), "left_semi"
    )
