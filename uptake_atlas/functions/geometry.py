"""Planar geometry on nested arrays.

A shape is an array of polygons, a polygon is an array of rings (exterior ring first), a ring is an array
of points, and a point is ``[longitude, latitude]``. A GeoJSON Polygon is a shape with one polygon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake_atlas.functions.json_text import parse_object

POLYGON = "Polygon"
MULTIPOLYGON = "MultiPolygon"

_POLYGON_TYPE = "array<array<array<double>>>"


def parse_geometry(geometry: Column) -> Column:
    """Parse a GeoJSON geometry string into a struct of ``type`` and ``polygons``.

    ``type`` is empty if missing, and null if the input is not a JSON object. ``polygons`` is null unless the shape
    is valid. A substring check selects the coordinate schema, so a valid geometry is parsed only once.
    """

    def parse_as(geometry_type: str) -> Column:
        coordinates_schema = (
            _POLYGON_TYPE if geometry_type == POLYGON else f"array<{_POLYGON_TYPE}>"
        )

        def to_valid_geometry(parsed: Column) -> Column:
            shape = (
                F.array(parsed.coordinates)
                if geometry_type == POLYGON
                else parsed.coordinates
            )
            return F.when(
                (parsed.type == geometry_type) & _is_valid_shape(shape),
                build_struct(F.lit(geometry_type), shape),
            )

        return F.transform(
            F.array(
                parse_object(geometry, f"type string, coordinates {coordinates_schema}")
            ),
            to_valid_geometry,
        )[0]

    def to_invalid_geometry(parsed: Column) -> Column:
        geometry_type = F.when(parsed.isNotNull(), F.coalesce(parsed.type, F.lit("")))
        return build_struct(geometry_type, F.lit(None).cast(f"array<{_POLYGON_TYPE}>"))

    def build_struct(geometry_type: Column, shape: Column) -> Column:
        return F.struct(geometry_type.alias("type"), shape.alias("polygons"))

    # The type name may be written with JSON escapes, so try both types if the input contains a backslash.
    parse_attempts = (
        F.when(
            geometry.contains(f'"{geometry_type}"') | geometry.contains("\\"),
            parse_as(geometry_type),
        )
        for geometry_type in (POLYGON, MULTIPOLYGON)
    )
    return F.coalesce(
        *parse_attempts,
        F.transform(
            F.array(parse_object(geometry, "type string")), to_invalid_geometry
        )[0],
    )


def flatten_points(polygons: Column | str) -> Column:
    """Flatten a shape into an array of points, including each ring's closing point."""
    return F.flatten(F.flatten(polygons))


def point_count(polygons: Column | str) -> Column:
    """Count the points in a shape, including each ring's closing point."""
    return F.array_size(flatten_points(polygons)).cast("long")


def longitudes(points: Column | str) -> Column:
    """Return the longitude of each point."""
    return F.transform(points, lambda point: point[0])


def latitudes(points: Column | str) -> Column:
    """Return the latitude of each point."""
    return F.transform(points, lambda point: point[1])


def consecutive_pairs(items: Column) -> Column:
    """Pair each array element with the next, as structs of ``start`` and ``end``."""
    num_pairs = F.size(items) - 1
    return F.arrays_zip(
        F.slice(items, 1, num_pairs).alias("start"),
        F.slice(items, 2, num_pairs).alias("end"),
    )


def to_geojson(geometry_type: Column, polygons: Column) -> Column:
    """Serialise a shape as a GeoJSON geometry of the given type."""

    def serialise(coordinates: Column) -> Column:
        return F.to_json(
            F.struct(geometry_type.alias("type"), coordinates.alias("coordinates"))
        )

    return F.when(geometry_type == POLYGON, serialise(polygons[0])).otherwise(
        serialise(polygons)
    )


def to_geojson_feature(properties: Column, geometry: Column | str) -> Column:
    """Build a single-line GeoJSON Feature from a properties struct and a geometry string."""
    prefix = F.lit('{"type":"Feature","properties":')
    geometry_key = F.lit(',"geometry":')
    suffix = F.lit("}")
    return F.concat(
        prefix,
        F.to_json(properties, {"ignoreNullFields": "false"}),
        geometry_key,
        geometry,
        suffix,
    )


def _is_valid_shape(polygons: Column) -> Column:
    def is_valid_point(point: Column) -> Column:
        return (F.size(point) == 2) & (
            F.abs(F.get(point, 0) + F.get(point, 1)) < float("inf")
        )

    def is_valid_ring(ring: Column) -> Column:
        is_closed = F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))
        return (F.size(ring) >= 4) & is_closed & F.forall(ring, is_valid_point)

    return (F.size(polygons) > 0) & F.forall(
        polygons, lambda rings: (F.size(rings) > 0) & F.forall(rings, is_valid_ring)
    )
