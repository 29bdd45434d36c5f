"""Parse GeoJSON feature collections and geometries from string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.functions.geometry import MULTIPOLYGON, POLYGON, parse_geometry
from uptake_atlas.functions.json_text import parse_object
from uptake_atlas.operators.frames import first_copies, spread, with_column_no_pushdown

# The feature properties that hold an area's code and name in each layer's boundary file.
CODE_PROPERTIES = {"lsoa": "LSOA11CD", "la": "LAD21CD", "ics": "STP21CD"}
NAME_PROPERTIES = {"lsoa": "LSOA11NM", "la": "LAD21NM", "ics": "STP21NM"}
LAYERS = tuple(CODE_PROPERTIES)

_PROPERTIES_SCHEMA = ", ".join(
    f"{name} string" for name in (*CODE_PROPERTIES.values(), *NAME_PROPERTIES.values())
)
_FEATURE_SCHEMA = f"properties struct<{_PROPERTIES_SCHEMA}>, geometry string"


def parse_feature_collections(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``features``, an array of JSON strings, or null if it is not a valid collection."""
    features = parse_object("content", "features array<string>").features
    return with_column_no_pushdown(files, "features", features).drop("content")


def explode_features(collections: DataFrame, layer: Column) -> DataFrame:
    """Explode ``features`` into rows with a 1-based ``feature_no`` and the columns from :func:`parse_features`."""
    features = collections.select(
        "*", F.posexplode("features").alias("feature_no", "feature")
    ).drop("features")
    return parse_features(
        spread(features).withColumn("feature_no", F.col("feature_no").cast("long") + 1),
        layer,
    )


def parse_features(features: DataFrame, layer: Column) -> DataFrame:
    """Replace the ``feature`` JSON string with its ``area_code``, ``area_name``, ``geometry`` and ``properties``."""

    def get_layer_property(property_by_layer: dict[str, str]) -> Column:
        return F.coalesce(
            *(
                F.when(layer == name, F.col("parsed.properties")[key])
                for name, key in property_by_layer.items()
            )
        )

    return (
        with_column_no_pushdown(
            features, "parsed", F.from_json("feature", _FEATURE_SCHEMA)
        )
        .withColumns(
            {
                "area_code": get_layer_property(CODE_PROPERTIES),
                "area_name": get_layer_property(NAME_PROPERTIES),
            }
        )
        .withColumns(
            {
                "geometry": F.col("parsed.geometry"),
                "properties": F.get_json_object("feature", "$.properties"),
            }
        )
        .drop("feature", "parsed")
    )


def parse_geometries(features: DataFrame) -> DataFrame:
    """Parse the ``geometry`` JSON string and add ``geometry_type``, ``polygons`` and ``status``.

    The status is the first match among ``missing``, ``not_json``, ``wrong_type``, ``bad_rings``
    and ``ok``. Only ``ok`` features have polygons. Their geometry is a Polygon or MultiPolygon with no
    empty arrays, in which every ring is closed and has at least four points of two numeric coordinates.
    """
    geometry_type = F.col("geometry_type")
    parsed = F.inline(F.array(parse_geometry(F.col("geometry")))).alias(
        "geometry_type", "polygons"
    )
    status = (
        F.when(F.col("geometry").isNull(), "missing")
        .when(geometry_type.isNull(), "not_json")
        .when(~geometry_type.isin(POLYGON, MULTIPOLYGON), "wrong_type")
        .when(F.col("polygons").isNull(), "bad_rings")
        .otherwise("ok")
    )
    return features.select("*", parsed).withColumn("status", status)


def get_valid_shapes(boundaries: DataFrame, *layers: str) -> DataFrame:
    """Return the valid features in ``layers`` (default: all), with ``polygons`` in place of the raw geometry.

    Features from a boundary store already have polygons and are not parsed again.
    """
    features = _filter_by_layers(boundaries, layers)
    return (
        features
        if "polygons" in features.columns
        else _parse_valid_shapes(spread(features, "feature_id"))
    )


def get_shapes_with_area_code(boundaries: DataFrame, *layers: str) -> DataFrame:
    """Return ``(feature_id, layer, area_code, polygons)`` for the :func:`get_valid_shapes` rows with an area code.

    Exact duplicates of an area's feature are redundant, so only the first is parsed and kept.
    """
    features_with_code = (
        _filter_by_layers(boundaries, layers)
        .filter("area_code IS NOT NULL")
        .drop("area_name")
    )
    deduplicated = first_copies(features_with_code, "feature_id")
    return (
        deduplicated
        if "polygons" in deduplicated.columns
        else _parse_valid_shapes(deduplicated)
    ).drop("geometry_type")


def _filter_by_layers(boundaries: DataFrame, layers: tuple[str, ...]) -> DataFrame:
    return boundaries.filter(F.col("layer").isin(*layers)) if layers else boundaries


def _parse_valid_shapes(features: DataFrame) -> DataFrame:
    return (
        parse_geometries(features)
        .filter("polygons IS NOT NULL")
        .drop("geometry", "status")
    )
