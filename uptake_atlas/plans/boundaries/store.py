"""Conversion of GeoJSON text to stored geometries that can be read without reparsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import (
    flatten_points,
    latitudes,
    longitudes,
    point_count,
    to_geojson,
    to_geojson_feature,
)
from uptake_atlas.functions.wkb import to_wkb
from uptake_atlas.operators.frames import spread
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.registry import job
from uptake_atlas.sinks.datasets import (
    is_up_to_date,
    publish_lines,
    publish_table,
    read_published,
)
from uptake_atlas.sources.geojson import get_valid_shapes, parse_geometries
from uptake_atlas.sources.tables import TableFolder, read_table
from uptake_atlas.workspace import resolve_output_folder

_PROPERTIES = ("feature_id", "layer", "area_code", "area_name")


def store_boundaries(
    boundaries: DataFrame, out_dir: str, source_fingerprint: str | None = None
) -> DataFrame:
    """Publish ``boundary_store`` and read it back with :func:`read_stored_shapes`.

    Valid geometries are stored twice: as ``wkb`` for mapping tools and as ``polygons`` for this library's operators.
    The table is partitioned by ``status``, and invalid features are quarantined with their raw ``geometry``.
    """
    geometry_cols = {
        "geometry": F.when(F.col("status") != "ok", F.col("geometry")),
        "wkb": to_wkb("geometry_type", "polygons"),
    }
    parsed = parse_geometries(spread(boundaries, "feature_id")).withColumns(
        geometry_cols
    )
    publish_table(
        parsed,
        f"{out_dir}/boundary_store",
        built_from=source_fingerprint,
        folders=["status"],
    )
    return read_stored_shapes(boundaries.sparkSession, out_dir)


def read_stored_shapes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the valid features from the boundary store under ``out_dir``."""
    return (
        read_published(spark, f"{out_dir}/boundary_store")
        .filter("status = 'ok'")
        .drop("status", "geometry")
    )


def read_boundaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read parsed features from an up-to-date store in either folder, falling back to the raw GeoJSON features."""
    inputs = TableFolder(spark, data_dir)
    for folder in filter(None, (out_dir, data_dir)):
        if is_up_to_date(
            spark,
            f"{folder}/boundary_store",
            lambda: inputs.fingerprint("boundary_features"),
        ):
            return read_stored_shapes(spark, folder).drop("wkb")
    return inputs.table("boundary_features")


@job
def build_boundary_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the boundaries of all layers to a table with binary geometry, and read it back.

    A store written to the data folder is reused by every job that needs geometries until the boundaries change.
    """
    inputs = TableFolder(spark, data_dir)
    fingerprint = inputs.fingerprint("boundary_features")
    shapes = store_boundaries(
        inputs.table("boundary_features"),
        resolve_output_folder(spark, out_dir),
        fingerprint,
    )
    return shapes.select(*_PROPERTIES, "geometry_type", F.hex("wkb").alias("wkb_hex"))


@job
def export_geojson_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each layer's valid boundaries as normalised, newline-delimited GeoJSON, and return the lines."""
    path = f"{resolve_output_folder(spark, out_dir)}/boundary_lines"
    feature = to_geojson_feature(
        F.struct(*_PROPERTIES), to_geojson(F.col("geometry_type"), F.col("polygons"))
    )
    shapes = get_valid_shapes(read_boundaries(spark, data_dir, out_dir))
    publish_lines(shapes.withColumn("feature", feature), path, "feature", ["layer"])
    return read_published(spark, path)


@job
def validate_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's geometry status, its size and bounding box if valid, and whether its code is duplicated."""
    boundaries = read_table(spark, data_dir, "boundary_features")
    duplicate_codes = (
        boundaries.groupBy("layer", "area_code").count().filter("count > 1")
    )
    parsed = parse_geometries(spread(boundaries, "feature_id")).withColumnRenamed(
        "polygons", "shape"
    )
    polygon_count = F.array_size("shape").cast("long")
    lons = longitudes(flatten_points("shape"))
    lats = latitudes(flatten_points("shape"))
    metrics = {
        "polygons": polygon_count,
        "holes": F.array_size(F.flatten("shape")) - polygon_count,
        "points": point_count("shape"),
        "min_longitude": F.array_min(lons),
        "min_latitude": F.array_min(lats),
        "max_longitude": F.array_max(lons),
        "max_latitude": F.array_max(lats),
    }
    joined = skew_join(
        parsed.withColumns(metrics), duplicate_codes, ["layer", "area_code"], "left"
    )
    return joined.select(
        "feature_id",
        "layer",
        "status",
        *metrics,
        F.col("count").isNotNull().alias("code_repeated"),
    )
