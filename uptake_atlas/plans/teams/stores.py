"""Incremental stores for team exports and boundary files, which are reparsed only when they change."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.names import extract_portfolio, qualify_project_name
from uptake_atlas.functions.wkb import to_wkb
from uptake_atlas.operators.frames import first_copies, union_by_name
from uptake_atlas.sinks.datasets import publish_table
from uptake_atlas.sinks.stores import PartStore
from uptake_atlas.sources.csv_text import rejected_files
from uptake_atlas.sources.exports import EXPORT_COLUMNS, export_records, inspect_exports
from uptake_atlas.sources.geojson import (
    LAYERS,
    explode_features,
    parse_feature_collections,
    parse_geometries,
)
from uptake_atlas.sources.tables import read_source_files
from uptake_atlas.workspace import materialise

FEATURE_KEY = ["folder", "file_id", "feature_no"]

# A stored row with a non-null reason represents an entire rejected file.
_FILE_SCHEMA = (
    "folder string, file_id bigint, file_name string, reason string, sources bigint"
)
_REPORT_ROW_SCHEMA = ", ".join(
    [
        "portfolio string, record_no bigint",
        *(f"{name} string" for name in EXPORT_COLUMNS),
    ]
)
_FEATURE_SCHEMA = "feature_no bigint, layer string, area_code string, area_name string, properties string, status string, wkb binary"


def team_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Return each folder's combined report. Malformed exports are published as ``rejected_exports``."""

    def parse_files(files: DataFrame) -> list[DataFrame]:
        inspected = inspect_exports(files)
        records = export_records(inspected).withColumn(
            "portfolio", extract_portfolio("file_name")
        )
        qualified = records.withColumn(
            "project_name", qualify_project_name("portfolio", "project_name")
        )
        rows = qualified.select(
            "folder", "sources", "portfolio", "record_no", *EXPORT_COLUMNS
        )
        return [first_copies(rows, "record_no"), rejected_files(inspected)]

    store = PartStore(
        spark,
        f"{out_dir}/report_store",
        f"{_FILE_SCHEMA}, {_REPORT_ROW_SCHEMA}",
        part=["folder", "sources"],
    )
    exports = read_source_files(spark, data_dir, "report")
    reports = _refresh_store(
        store, exports, ["folder"], parse_files, f"{out_dir}/rejected_exports"
    )
    return reports.select("folder", "portfolio", "record_no", *EXPORT_COLUMNS)


def team_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Return every boundary file's features, with their full ``properties``, ``status`` and, if valid, ``wkb``.

    Files that are not feature collections are published as ``unreadable_boundary_files``.
    """

    def parse_files(files: DataFrame) -> list[DataFrame]:
        collections = parse_feature_collections(
            files.withColumnRenamed("dataset", "layer")
        )
        shapes = parse_geometries(explode_features(collections, F.col("layer")))
        unreadable = collections.filter("features IS NULL").withColumn(
            "reason", F.lit("not_geojson")
        )
        return [
            shapes.withColumn("wkb", to_wkb("geometry_type", "polygons")),
            unreadable,
        ]

    file_key = ["folder", "file_id"]
    store = PartStore(
        spark,
        f"{out_dir}/boundary_store",
        f"{_FILE_SCHEMA}, {_FEATURE_SCHEMA}",
        part=[*file_key, "sources"],
    )
    files = read_source_files(spark, data_dir, *LAYERS)
    return _refresh_store(
        store, files, file_key, parse_files, f"{out_dir}/unreadable_boundary_files"
    )


def _refresh_store(
    store: PartStore,
    files: DataFrame,
    part_key: Sequence[str],
    parse_files: Callable[[DataFrame], list[DataFrame]],
    rejected_path: str,
) -> DataFrame:
    """Parse new and changed parts, drop deleted ones, publish the rejected files and return the remaining rows."""
    digest = F.bit_xor(F.xxhash64("file_id", "dataset", "file_name", "content")).alias(
        "sources"
    )
    source_parts = materialise(files.groupBy(*part_key).agg(digest))
    ledger = store.ledger().drop("version")
    changed_parts = (
        materialise(source_parts.subtract(ledger))
        if store.versions.current()
        else source_parts
    )
    stale_parts = ledger.subtract(source_parts)
    if not (changed_parts.isEmpty() and stale_parts.isEmpty()):
        # Taking the keys from ``changed_parts`` lets valid and rejected exports share one scan and shuffle.
        store.replace(
            stale_parts,
            union_by_name(parse_files(changed_parts.join(files, list(part_key)))),
            entered=changed_parts,
            all_entered=True,
        )
    rows = store.rows()
    publish_table(
        rows.filter("reason IS NOT NULL").select(
            "file_id", "folder", "file_name", "reason"
        ),
        rejected_path,
    )
    return rows.filter("reason IS NULL").drop("reason", "sources")
