"""Ingestion of the GeoJSON boundary files in the teams' data folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import point_count
from uptake_atlas.functions.wkb import to_wkb
from uptake_atlas.plans.report.freshness import is_stale, source_freshness
from uptake_atlas.registry import job
from uptake_atlas.session import run_concurrently
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sinks.stores import PartStore
from uptake_atlas.sources.geojson import (
    LAYERS,
    explode_features,
    parse_feature_collections,
    parse_geometries,
)
from uptake_atlas.sources.tables import read_source_files
from uptake_atlas.workspace import materialise, resolve_output_folder

_FEATURE_COLUMNS = (
    "file_id",
    "feature_no",
    "folder",
    "dataset",
    "area_code",
    "area_name",
)
_FILE_COLUMNS = ("folder", "dataset", "file_name")
_SCHEMA = (
    "file_id bigint, feature_no bigint, folder string, dataset string, area_code string, area_name string, "
    "file_name string, wkb binary"
)


def feature_store(spark: SparkSession, out_dir: str) -> PartStore:
    """Return the store of all teams' boundary features under ``out_dir``, overwritten per source file."""
    return PartStore(
        spark, f"{out_dir}/boundary_file_store", _SCHEMA, part=_FILE_COLUMNS
    )


@job
def scan_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feature in each readable boundary file, with its geometry status and point count."""
    features = explode_features(
        parse_feature_collections(read_source_files(spark, data_dir, *LAYERS)),
        F.col("dataset"),
    )
    return parse_geometries(features).select(
        *_FEATURE_COLUMNS, "status", point_count("polygons").alias("points")
    )


@job
def refresh_boundary_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the boundary files that are newer than their targets, and return their features.

    Up-to-date files are not parsed, and unreadable files keep their previously stored features. Every file is
    recorded in ``boundary_file_log`` as ``updated``, ``up_to_date`` or ``unreadable``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    targets = source_freshness(spark, data_dir).select(
        "folder", "dataset", "target_time"
    )
    stale = is_stale(F.col("modified_at"), F.col("target_time"))
    sources = read_source_files(spark, data_dir, *LAYERS).join(
        targets, ["folder", "dataset"]
    )
    outcome = (
        F.when(~stale, "up_to_date")
        .when(F.col("features").isNull(), "unreadable")
        .otherwise("updated")
    )
    parsed = parse_feature_collections(
        sources.withColumn("content", F.when(stale, F.col("content")))
    )
    files = materialise(parsed.withColumn("outcome", outcome))

    updated_files = files.filter("outcome = 'updated'")
    file_log = files.drop("features")
    shapes = parse_geometries(explode_features(updated_files, F.col("dataset")))
    features = shapes.withColumn("wkb", to_wkb("geometry_type", "polygons"))
    stored_features = feature_store(spark, out_dir).replace(
        updated_files.select(*_FILE_COLUMNS), features
    )
    run_concurrently(
        spark,
        lambda: publish_table(
            file_log.filter("outcome = 'unreadable'"),
            f"{out_dir}/unreadable_boundary_files",
        ),
        lambda: publish_table(file_log, f"{out_dir}/boundary_file_log"),
    )
    return stored_features.select(*_FEATURE_COLUMNS, F.hex("wkb").alias("wkb_hex"))
