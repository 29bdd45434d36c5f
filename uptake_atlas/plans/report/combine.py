"""Build the combined report and the prepared version that every dashboard uses as input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import (
    OLD_REGION_PREFIX,
    REGION_PREFIX,
    current_spelling,
    extract_portfolio,
    qualify_project_name,
)
from uptake_atlas.functions.stages import stage_number, view_stage
from uptake_atlas.operators.frames import first_copies, replace_in_strings
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_csv
from uptake_atlas.sources.tables import read_table
from uptake_atlas.workspace import resolve_output_folder

REPORT_VALUE_COLUMNS = ("name", "project_name", "stage", "interest", "why_important")
# Placeholder shown on the dashboards for a null stage or interest.
NOT_AVAILABLE = "Not Available"


def with_portfolio(exports: DataFrame) -> DataFrame:
    """Derive ``portfolio`` from ``file_name`` and prefix each project name with it."""
    tagged = exports.withColumn("portfolio", extract_portfolio("file_name"))
    return tagged.withColumn(
        "project_name", qualify_project_name("portfolio", "project_name")
    )


def combine_exports(
    exports: DataFrame, dedupe: Callable[[DataFrame, str], DataFrame] = first_copies
) -> DataFrame:
    """Deduplicate rows within each portfolio, keeping the first ``row_seq``. Extra columns are passed through."""
    value_columns = [
        name
        for name in exports.columns
        if name not in ("row_seq", "file_name", "portfolio")
    ]
    rows = exports.select(
        "row_seq", extract_portfolio("file_name").alias("portfolio"), *value_columns
    )
    return dedupe(rows, "row_seq").withColumn(
        "project_name", qualify_project_name("portfolio", "project_name")
    )


def normalise_region_prefixes(df: DataFrame) -> DataFrame:
    """Replace the legacy region prefix with the current one in every string column."""
    return replace_in_strings(df, OLD_REGION_PREFIX, REGION_PREFIX)


def filter_named_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``name`` and normalise its region prefix."""
    return df.filter("name IS NOT NULL").withColumn("name", current_spelling("name"))


def fill_blanks(report: DataFrame) -> DataFrame:
    """Fill null ``stage`` and ``interest`` values with ``NOT_AVAILABLE``."""
    return report.fillna(NOT_AVAILABLE, ["stage", "interest"])


def prepare(report: DataFrame) -> DataFrame:
    """Clean a combined report and add ``stage_number`` and ``view_stage``. Duplicates created by cleaning are kept."""
    cleaned = fill_blanks(normalise_region_prefixes(report)).withColumn(
        "stage_number", stage_number("stage")
    )
    return cleaned.withColumn(
        "view_stage", view_stage(F.col("stage_number"), F.col("interest"))
    )


def read_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined report from the current exports without writing it."""
    return combine_exports(read_table(spark, data_dir, "portfolio_exports"))


@job
def combined_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine the current exports into one deduplicated report, and publish it as CSV with a header.

    Comparison is exact and null-safe. Duplicates across different portfolios are kept.
    """
    return publish_csv(
        read_report(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/combined_report",
    )


@job
def prepared_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined report with region prefixes normalised, nulls filled and the two stage columns all views use."""
    return prepare(read_report(spark, data_dir))
