"""Distances and map tiles on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake_atlas.functions.measures import clamp

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are both in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0, 1)))


def to_cartesian_km(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred x, y and z, which avoids special cases at the poles and the antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = EARTH_RADIUS_KM * F.cos(lat_rad)
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    )


def mercator_tile(
    latitude: Column, longitude: Column, zoom: Column
) -> tuple[Column, Column]:
    """Return the x and y indexes of the Web Mercator tile containing a point."""
    tiles_per_axis = F.pow(F.lit(2), zoom)
    tile_x = F.floor(tiles_per_axis * (longitude + 180) / 360)
    tile_y = F.floor(
        tiles_per_axis * (1 - F.asinh(F.tan(F.radians(latitude))) / math.pi) / 2
    )
    return clamp(tile_x, 0, tiles_per_axis - 1).cast("int"), clamp(
        tile_y, 0, tiles_per_axis - 1
    ).cast("int")
