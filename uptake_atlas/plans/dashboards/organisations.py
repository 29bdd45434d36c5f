"""Organisation project summaries, map points and the organisation dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import equal_width_bin, ordinal_label
from uptake_atlas.functions.names import current_spelling
from uptake_atlas.functions.patterns import matches_itself
from uptake_atlas.functions.stages import STAGE_LABELS, project_ended, status_colour
from uptake_atlas.functions.text import (
    LINE_BREAK,
    TOOLTIP_WIDTH,
    chunk_lines,
    newlines_to_breaks,
    wrap_text,
)
from uptake_atlas.operators.frames import scope_columns, with_global_aggregate
from uptake_atlas.operators.joins import (
    ROWS_PER_SALT,
    bloom_prefilter,
    skew_join,
    without_rare_copies,
)
from uptake_atlas.operators.matching import MatchMode, find_matching_pairs
from uptake_atlas.operators.ordering import BLOCK_SIZE, concat_in_order, with_position
from uptake_atlas.plans.dashboards.settings import (
    DEFAULT_DASHBOARD_SETTINGS,
    DashboardSettings,
)
from uptake_atlas.plans.report.combine import (
    combine_exports,
    filter_named_rows,
    prepare,
    read_report,
    normalise_region_prefixes,
)
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_table, select_published
from uptake_atlas.sources.tables import read_table, read_tables
from uptake_atlas.workspace import materialise, resolve_output_folder

# Number of colour classes for the organisation points.
POINT_CLASSES = 11
DEFAULT_ORGANISATION = "ICS: Cambridge and Peterborough"

# Columns of the combined report required for the counts and project lists.
LISTED_COLUMNS = ("row_seq", "portfolio", "name", "project_name")


def count_rows_by_name(report: DataFrame) -> DataFrame:
    """Count report rows per name as ``(name, project_count)``, including repeated and ended projects."""
    return (
        report.filter("name IS NOT NULL")
        .groupBy(*scope_columns(report), "name")
        .agg(F.count("*").alias("project_count"))
    )


def join_counts_to_locations(
    report: DataFrame,
    organisations: DataFrame,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``(name, latitude, longitude, *detail_columns, project_count)`` for each listed organisation and unlisted name.

    Unless ``unify_names_first`` is set, a region spelt differently in the organisation list and the report
    appears twice: once with its coordinates and once with its count.
    """
    join_keys = [*scope_columns(report), "name"]
    locations = organisations.filter("name IS NOT NULL").select(
        *join_keys, "latitude", "longitude", *detail_columns
    )
    if settings.unify_names_first:
        locations = filter_named_rows(locations)
        report = filter_named_rows(report)
    return filter_named_rows(
        locations.join(count_rows_by_name(report), join_keys, "full")
    ).fillna(0, ["project_count"])


def match_report_names(
    names: DataFrame, report: DataFrame, match_mode: MatchMode
) -> DataFrame:
    """Return ``(name, report_name)`` pairs linking each of ``names`` to its matches in a combined report."""
    scope = scope_columns(report)
    pairs = find_matching_pairs(
        names.select(*scope, "name"),
        report.select(*scope, current_spelling("name")),
        match_mode,
    )
    return materialise(pairs.toDF(*scope, "name", "report_name"))


def match_organisation_names(
    rows: DataFrame,
    organisations: DataFrame,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Apply :func:`match_report_names` to all organisations. ``rows`` need not be combined, as duplicates add no names."""
    scope = scope_columns(rows)
    reported_names = rows.select(
        *scope, current_spelling("name").alias("name"), F.lit(True).alias("reported")
    )
    listed_names = organisations.select(*scope, current_spelling("name"), F.lit(False))
    names = materialise(
        reported_names.union(listed_names)
        .groupBy(*scope, "name")
        .agg(F.bool_or("reported").alias("reported"))
    )
    return match_report_names(
        names, names.filter("reported"), settings.organisation_match
    )


def match_and_locate(
    report: DataFrame,
    organisations: DataFrame,
    settings: DashboardSettings,
    detail_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`match_organisation_names` and :func:`join_counts_to_locations` in one pass over a combined report."""
    counts = materialise(
        join_counts_to_locations(report, organisations, settings, detail_columns)
    )
    reported = counts.filter("project_count > 0")
    unreported = counts.filter("project_count = 0")
    return match_organisation_names(reported, unreported, settings), counts


def match_and_combine(
    exports: DataFrame, organisations: DataFrame, settings: DashboardSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the name matches and counts from :func:`match_and_locate`, and the combined report's ``LISTED_COLUMNS``."""
    report = materialise(
        combine_exports(exports, without_rare_copies).select(*LISTED_COLUMNS)
    )
    return *match_and_locate(report, organisations, settings), report


def with_self_match_flag(
    df: DataFrame, settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS
) -> DataFrame:
    """Add ``lists_own``: whether a name matches itself, which guarantees that its list includes all its own projects."""
    is_regex = settings.organisation_match == MatchMode.REGEX
    return df.withColumn(
        "lists_own", matches_itself(F.col("name")) if is_regex else F.lit(True)
    )


def claimed_rows(name_matches: DataFrame, report: DataFrame) -> DataFrame:
    """Return ``(name, report_name, portfolio, row_seq, project_name)`` for each matched report row that has a project."""
    scope = scope_columns(report)
    project_rows = normalise_region_prefixes(
        report.select(*scope, *LISTED_COLUMNS).filter("project_name IS NOT NULL")
    )
    return name_matches.join(
        project_rows.withColumnRenamed("name", "report_name"), ["report_name", *scope]
    )


def build_project_lists(name_matches: DataFrame, report: DataFrame) -> DataFrame:
    """Return ``(name, projects)`` for each name with matched projects, concatenated in report order as a tooltip."""
    return concat_projects_by_name(claimed_rows(name_matches, report))


def build_organisation_lists(
    name_matches: DataFrame,
    counts: DataFrame,
    report: DataFrame,
    settings: DashboardSettings,
) -> DataFrame:
    """Compute :func:`build_project_lists` for all organisations from the results of :func:`match_and_combine`.

    A name with few rows that matches no other name skips the join and block-wise concatenation, so its rows are shuffled once.
    The same Bloom filter splits the rows and the matches, so a false positive only sends a name down the slow path.
    """
    skewed_names = counts.filter(F.col("project_count") > ROWS_PER_SALT).select("name")
    slow_path_names = materialise(
        name_matches.filter("name != report_name").select("name").union(skewed_names)
    )
    slow_path_matches = materialise(
        bloom_prefilter(name_matches, slow_path_names, "name")
    )

    project_rows = filter_named_rows(report).filter("project_name IS NOT NULL")
    fast_path_rows = with_self_match_flag(
        bloom_prefilter(project_rows, slow_path_names, "name", "left_anti"), settings
    ).filter("lists_own")
    slow_path_rows = bloom_prefilter(
        project_rows, slow_path_matches.selectExpr("report_name AS name"), "name"
    )
    return concat_projects_by_name(
        normalise_region_prefixes(fast_path_rows), block_size=None
    ).unionByName(build_project_lists(slow_path_matches, slow_path_rows))


def concat_projects_by_name(
    rows: DataFrame, block_size: int | None = BLOCK_SIZE
) -> DataFrame:
    """Aggregate into ``(name, projects)``. Each row must already be keyed by the name whose list it belongs to."""
    project_lists = concat_in_order(
        rows, "name", "portfolio", "row_seq", "project_name", LINE_BREAK, block_size
    )
    return project_lists.withColumn(
        "projects", newlines_to_breaks("project_name")
    ).drop("project_name")


def with_project_lists(df: DataFrame, project_lists: DataFrame) -> DataFrame:
    """Add each name's ``projects``, defaulting to an empty string."""
    return skew_join(df, project_lists, [*scope_columns(df), "name"], "left").fillna(
        "", ["projects"]
    )


def classify_points(summary: DataFrame) -> DataFrame:
    """Return the summary rows that have coordinates, binned into colour classes over the full summary's count range."""
    count = F.col("project_count")
    bounds = F.col("extremes")
    points = summary.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    with_bounds = with_global_aggregate(
        points, "extremes", summary, F.array(F.min(count), F.max(count))
    )
    colour_class = equal_width_bin(count, bounds[0], bounds[1], POINT_CLASSES)
    return with_bounds.select(*summary.columns, colour_class.alias("count_class"))


def build_organisation_bars(
    report: DataFrame, settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS
) -> DataFrame:
    """Build one chart bar per row of a combined report, with its stage, colour and wrapped note."""
    has_ended = project_ended(F.col("stage_number"), F.col("interest"))
    return prepare(report).select(
        *scope_columns(report),
        "row_seq",
        "name",
        "project_name",
        "stage_number",
        ordinal_label("stage_number", STAGE_LABELS).alias("stage_label"),
        "interest",
        has_ended.alias("project_ended"),
        status_colour(has_ended, settings.ended_colour, settings.running_colour).alias(
            "colour"
        ),
        wrap_text(
            "why_important", settings.tooltip_width, settings.keep_line_tails
        ).alias("why_important"),
    )


@job
def organisation_summary(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return each organisation's location, project count and project list.

    The count uses the exact name, while by default the list treats the name as a regular expression. So
    ``Ash`` also lists the projects of ``Ash North``, and ``Elm (East)`` does not list its own.
    """
    exports, organisations = read_tables(
        spark, data_dir, "portfolio_exports", "organisations"
    )
    name_matches, counts, report = match_and_combine(exports, organisations, settings)
    return with_project_lists(
        counts, build_organisation_lists(name_matches, counts, report, settings)
    )


@job
def organisation_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary with region names normalised first and exact name matching, so that counts and lists agree."""
    return organisation_summary(
        spark,
        data_dir,
        DashboardSettings(organisation_match=MatchMode.EXACT, unify_names_first=True),
    )


@job
def organisation_project_rows(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the summary's project lists as one numbered row per entry, with the matched report name.

    A list stored in a single value cannot exceed 2 GB. This format has no such limit and supports pagination.
    """
    exports, organisations = read_tables(
        spark, data_dir, "portfolio_exports", "organisations"
    )
    name_matches, _, report = match_and_combine(exports, organisations, settings)
    numbered = with_position(
        claimed_rows(name_matches, report), ["portfolio", "row_seq"], groups=["name"]
    )
    return numbered.select("name", "position", "project_name", "report_name")


@job
def organisation_point_layer(
    spark: SparkSession,
    data_dir: str,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Return the organisation points overlaid on every map layer, binned into eleven colour classes by project count."""
    exports, organisations = read_tables(
        spark, data_dir, "portfolio_exports", "organisations"
    )
    name_matches, counts, report = match_and_combine(exports, organisations, settings)
    return classify_points(
        with_project_lists(
            counts, build_organisation_lists(name_matches, counts, report, settings)
        )
    )


@job
def organisation_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: DashboardSettings = DEFAULT_DASHBOARD_SETTINGS,
) -> DataFrame:
    """Publish the organisation dashboard's table of project stages and statuses, for lookup by name."""
    bars = build_organisation_bars(read_report(spark, data_dir), settings)
    return publish_table(
        bars,
        f"{resolve_output_folder(spark, out_dir)}/organisation_view",
        selector=["name"],
    )


@job
def select_organisation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = DEFAULT_ORGANISATION,
) -> DataFrame:
    """Return one organisation's rows from the view in ``out_dir``. If ``out_dir`` is omitted, publish the view first."""
    if out_dir is None:
        out_dir = resolve_output_folder(spark, None)
        organisation_view(spark, data_dir, out_dir)
    return select_published(spark, f"{out_dir}/organisation_view", name)


@job
def wrap_notes_whole(
    spark: SparkSession, data_dir: str, width: int = TOOLTIP_WIDTH
) -> DataFrame:
    """Wrap each export row's note to tooltip width, keeping the trailing text that the dashboard drops from each line."""
    exports = read_table(spark, data_dir, "portfolio_exports")
    chunked = exports.select(
        "row_seq", chunk_lines("why_important", width, keep_tail=True).alias("cut")
    )
    wrapped = F.array_join("cut", LINE_BREAK)
    chunk_count = F.size("cut").cast("long")
    return chunked.select(
        "row_seq", wrapped.alias("wrapped"), chunk_count.alias("pieces")
    )
