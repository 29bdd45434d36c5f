"""Jobs for the individual steps that turn export rows into dashboard bars and tooltips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions import measures, stages, text
from uptake_atlas.operators.frames import first_copies, union_by_name
from uptake_atlas.plans.dashboards.organisations import build_organisation_bars
from uptake_atlas.plans.dashboards.projects import DEFAULT_PROJECT
from uptake_atlas.plans.report.combine import (
    fill_blanks,
    prepared_report,
    read_report,
    normalise_region_prefixes,
    with_portfolio,
)
from uptake_atlas.plans.report.quality import selectable_values
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table, read_tables


@job
def portfolio_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's row count and the portfolio derived from its name."""
    exports = with_portfolio(read_table(spark, data_dir, "portfolio_exports"))
    return exports.groupBy("file_name", "portfolio").agg(
        F.count("*").alias("row_count")
    )


@job
def qualify_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's qualified project name, as shown in the dashboard selectors."""
    exports = with_portfolio(read_table(spark, data_dir, "portfolio_exports"))
    return exports.select("row_seq", "portfolio", "project_name")


@job
def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and current export rows by column name. Current rows have null timestamps."""
    return union_by_name(
        read_tables(spark, data_dir, "export_history", "portfolio_exports")
    )


@job
def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows within each export file, keeping the first occurrence unchanged."""
    return first_copies(read_table(spark, data_dir, "portfolio_exports"), "row_seq")


@job
def replace_in_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise region prefixes to the current form in every string column of the combined report."""
    return normalise_region_prefixes(read_report(spark, data_dir))


@job
def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing stages, interests and notes in the combined report with the dashboard defaults."""
    return fill_blanks(read_report(spark, data_dir)).fillna("", ["why_important"])


@job
def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct organisations, projects and portfolios in the prepared report, with row counts."""
    return selectable_values(prepared_report(spark, data_dir))


@job
def filter_contains(
    spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Filter the prepared report to rows whose project name contains ``project`` as a literal substring."""
    return prepared_report(spark, data_dir).filter(
        F.col("project_name").contains(project)
    )


@job
def stage_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stage value in the exports, with its row count and parsed stage number."""
    stage_counts = (
        read_table(spark, data_dir, "portfolio_exports")
        .groupBy("stage")
        .agg(F.count("*").alias("row_count"))
    )
    return stage_counts.withColumn("stage_number", stages.stage_number("stage"))


@job
def project_view_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (stage number, interest) pair in the report, with its project dashboard stage and row count."""
    return (
        prepared_report(spark, data_dir)
        .groupBy("stage_number", "interest", "view_stage")
        .agg(F.count("*").alias("row_count"))
    )


@job
def ordinal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's stage labels for the organisation and project dashboards."""
    return prepared_report(spark, data_dir).select(
        "row_seq",
        measures.ordinal_label("stage_number", stages.STAGE_LABELS).alias(
            "stage_label"
        ),
        measures.ordinal_label("view_stage", stages.VIEW_STAGE_LABELS).alias(
            "view_label"
        ),
    )


@job
def project_ended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's ``project_ended`` flag, with the stage and interest it is derived from."""
    bars = build_organisation_bars(read_report(spark, data_dir))
    return bars.select("row_seq", "stage_number", "interest", "project_ended")


@job
def status_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars by organisation and colour."""
    return (
        build_organisation_bars(read_report(spark, data_dir))
        .groupBy("name", "colour")
        .agg(F.count("*").alias("bars"))
    )


@job
def wrap_text(
    spark: SparkSession, data_dir: str, width: int = text.TOOLTIP_WIDTH
) -> DataFrame:
    """Wrap each export row's note for the tooltip, keeping only full-width chunks."""
    exports = read_table(spark, data_dir, "portfolio_exports")
    return exports.select(
        "row_seq", text.wrap_text("why_important", width).alias("wrapped")
    )


@job
def newlines_to_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's full note with newlines replaced by HTML line breaks."""
    exports = read_table(spark, data_dir, "portfolio_exports")
    return exports.select(
        "row_seq", text.newlines_to_breaks("why_important").alias("note")
    )
