"""Ingest and audit the raw CSV exports in the teams' data folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import extract_portfolio, qualify_project_name
from uptake_atlas.operators.frames import first_copies
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import publish_csv, publish_table
from uptake_atlas.sources import csv_text
from uptake_atlas.sources.exports import (
    EXPORT_COLUMNS,
    EXPORT_HEADERS,
    export_records,
    inspect_exports,
)
from uptake_atlas.sources.tables import read_source_files
from uptake_atlas.workspace import resolve_output_folder


@job
def scan_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read exports with differing headers into one table, tagging each record with its portfolio.

    A malformed file is rejected entirely, since a partial load would make its missing projects appear
    to have ended. Rejected files are published as ``rejected_exports`` with the reason.
    """
    inspected = _read_inspected_exports(spark, data_dir)
    publish_table(
        csv_text.rejected_files(inspected),
        f"{resolve_output_folder(spark, out_dir)}/rejected_exports",
    )
    records = export_records(inspected).withColumn(
        "portfolio", extract_portfolio("file_name")
    )
    return records.select(
        "file_id", "record_no", "folder", "portfolio", *EXPORT_COLUMNS
    )


@job
def combine_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each team's combined report from its raw exports, and publish the reports as one CSV with a header.

    Duplicates across folders or portfolios are kept, as are records that differ only in unknown columns.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    records = scan_export_files(spark, data_dir, out_dir).select(
        "folder", "portfolio", "record_no", *EXPORT_COLUMNS
    )
    qualified = records.withColumn(
        "project_name", qualify_project_name("portfolio", "project_name")
    )
    return publish_csv(first_copies(qualified, "record_no"), f"{out_dir}/team_reports")


@job
def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's parse status, record count and schema drift (missing or extra columns)."""
    expected_headers = F.lit(list(EXPORT_HEADERS))
    status = F.col("status")

    def format_headers(headers: Column) -> Column:
        return F.when(
            ~status.isin(csv_text.EMPTY, csv_text.OPEN_QUOTE),
            F.array_join(F.sort_array(headers), ";"),
        )

    return _read_inspected_exports(spark, data_dir).select(
        "file_id",
        "folder",
        "file_name",
        "status",
        F.when(status == csv_text.OK, F.size("records").cast("long")).alias(
            "record_count"
        ),
        format_headers(F.array_except(expected_headers, "header")).alias(
            "absent_columns"
        ),
        format_headers(F.array_except("header", expected_headers)).alias(
            "extra_columns"
        ),
    )


def _read_inspected_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspect_exports(read_source_files(spark, data_dir, "report"))
