"""Naive planar geometry, used as a reference implementation for testing the operators."""

from __future__ import annotations

import json
import math
import struct
from itertools import pairwise


def parse_polygons(geometry: str) -> list:
    parsed = json.loads(geometry)
    return (
        [parsed["coordinates"]]
        if parsed["type"] == "Polygon"
        else parsed["coordinates"]
    )


def is_valid_geometry(geometry: dict | None) -> bool:
    if not geometry or geometry["type"] not in ("Polygon", "MultiPolygon"):
        return False
    polygons = parse_polygons(json.dumps(geometry))
    return bool(polygons) and all(
        rings and all(len(ring) > 3 and ring[0] == ring[-1] for ring in rings)
        for rings in polygons
    )


def turn(a, b, c) -> float:
    return (b[0] - a[0]) * (c[1] - a[1]) - (c[0] - a[0]) * (b[1] - a[1])


def area(polygons) -> float:
    def ring_area(ring):
        return abs(sum(turn(ring[0], a, b) for a, b in pairwise(ring))) / 2

    return sum(
        ring_area(exterior) - sum(map(ring_area, holes))
        for exterior, *holes in polygons
    )


def contains(polygons, x, y) -> bool:
    def ring_contains_point(ring):
        angles = [math.atan2(py - y, px - x) for px, py in ring]
        return (
            abs(
                sum(
                    math.remainder(end - start, math.tau)
                    for start, end in pairwise(angles)
                )
            )
            > math.pi
        )

    return any(
        ring_contains_point(exterior) and not any(map(ring_contains_point, holes))
        for exterior, *holes in polygons
    )


def edges_cross(first, second) -> bool:
    (a, b), (c, d) = first, second
    return turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0


def wkb_hex(geometry_type: str, polygons) -> str:
    def encode_polygon(rings):
        encoded_rings = (
            struct.pack("<I", len(ring))
            + b"".join(struct.pack("<dd", *point) for point in ring)
            for ring in rings
        )
        return struct.pack("<BII", 1, 3, len(rings)) + b"".join(encoded_rings)

    header = (
        struct.pack("<BII", 1, 6, len(polygons))
        if geometry_type == "MultiPolygon"
        else b""
    )
    return (header + b"".join(map(encode_polygon, polygons))).hex().upper()
