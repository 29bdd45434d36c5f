"""Streaming alerts for organisations with missing coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.plans.organisations.locations import find_missing_locations
from uptake_atlas.plans.report.combine import filter_named_rows
from uptake_atlas.registry import job
from uptake_atlas.sources.tables import read_table, stream_table
from uptake_atlas.streaming.runner import FILES_PER_BATCH, upsert_stream
from uptake_atlas.workspace import resolve_output_folder


@job
def stream_unlocated_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain one alert per organisation name without coordinates, with its first received time and source file."""
    named_rows = filter_named_rows(
        stream_table(spark, data_dir, "export_history", files_per_batch)
    )
    # Stateful streams have no adaptive skew handling, so aggregate hot keys to one row before the join.
    first_seen = named_rows.groupBy("name").agg(
        F.min(F.struct("received_at", "file_name")).alias("first")
    )
    alerts = find_missing_locations(
        first_seen, read_table(spark, data_dir, "organisations")
    ).selectExpr(
        "name",
        "reason",
        "first.received_at AS first_received",
        "first.file_name AS first_file",
    )
    return upsert_stream(
        alerts, f"{resolve_output_folder(spark, out_dir)}/unlocated_alerts", ["name"]
    )
