from __future__ import annotations

import math
import random

import pytest

from tests import planar
from tests.comparing import assert_same_rows
from tests.tables import square
from uptake_atlas.operators.containment import join_containing_shapes
from uptake_atlas.operators.outlines import compute_centroids
from uptake_atlas.operators.proximity import join_nearest, join_within_radius
from uptake_atlas.workspace import materialise

SHAPES_SCHEMA = "shape int, polygons array<array<array<array<double>>>>"


def random_star_ring(rng, x, y, max_radius, num_vertices):
    angles = [math.tau * index / num_vertices for index in range(num_vertices)]
    radii = [max_radius * rng.uniform(0.4, 1) for _ in angles]
    ring = [
        [x + radius * math.cos(angle), y + radius * math.sin(angle)]
        for angle, radius in zip(angles, radii)
    ]
    return [*ring, ring[0]][:: rng.choice([1, -1])]


def km(a, b):
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*a[1:]), to_unit_vector(*b[1:])) / 2)
    )


def random_points(rng, label, count, latitude, longitude, max_offset):
    return [
        (
            f"{label} {index:03}",
            min(90.0, latitude + rng.uniform(-max_offset, max_offset)),
            math.remainder(longitude + rng.uniform(-max_offset, max_offset), 360),
        )
        for index in range(count)
    ]


def points(spark, id_column, rows):
    return materialise(
        spark.createDataFrame(
            rows, f"{id_column} string, latitude double, longitude double"
        )
    )


def test_containment_join_matches_brute_force_winding_number(spark):
    rng = random.Random(1)
    shapes = [
        [
            [
                random_star_ring(
                    rng, rng.uniform(-2, 2), rng.uniform(-2, 2), rng.uniform(0.05, 1), 9
                )
            ]
        ]
        for _ in range(25)
    ]
    shapes.append(
        [
            [
                random_star_ring(rng, 0, 0, 3, 400),
                random_star_ring(rng, 0, 0, 0.9, 30),
                random_star_ring(rng, 0.2, 0, 0.9, 8),
            ],
            [random_star_ring(rng, 0, 0, 0.3, 5)],
        ]
    )
    shapes.append([[square(-1.0, -1.0, 1.5)], [square(-0.5, -0.5, 1.5)]])
    shapes.append([[[[0.0, 0.0], [1.0, 0.0], [2.0, 0.0], [0.0, 0.0]]]])
    query_points = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(600)]
    query_points += [(x - 0.01, y) for x, y in shapes[25][0][0][:-1:4]]

    actual = join_containing_shapes(
        spark.createDataFrame(query_points, "longitude double, latitude double"),
        spark.createDataFrame(enumerate(shapes), SHAPES_SCHEMA),
    )
    expected = [
        (x, y, shape_id)
        for shape_id, shape in enumerate(shapes)
        for x, y in query_points
        if planar.contains(shape, x, y)
    ]
    assert_same_rows(actual, expected)


def test_centroids_are_area_weighted_and_subtract_holes(spark):
    shapes = [
        [[square(0.0, 0.0, 2.0)[::-1]]],
        [[square(0.0, 0.0, 2.0), square(0.0, 0.0)]],
        [[square(0.0, 0.0)], [square(4.0, 0.0, 2.0)[::-1]]],
        [[[[0.1, 52.1], [0.2, 52.2], [0.4, 52.4], [0.1, 52.1]]]],
        [[square(0.0, 0.0), square(0.0, 0.0)]],
    ]
    expected = [(0, 1.0, 1.0), (1, 3.5 / 3, 3.5 / 3), (2, 4.1, 0.9)]
    assert_same_rows(
        compute_centroids(spark.createDataFrame(enumerate(shapes), SHAPES_SCHEMA)),
        expected,
    )


def test_radius_join_handles_pole_and_antimeridian(spark):
    rng = random.Random(2)
    centres = {
        "town": (52, 0),
        "date line": (-10, 180),
        "pole": (89.97, 30),
        "axes": (0, 0),
    }
    origins, targets = (
        [
            row
            for name, centre in centres.items()
            for row in random_points(rng, name, 60, *centre, 0.06)
        ]
        for _ in range(2)
    )
    expected = [
        (*origin, target[0], km(origin, target))
        for origin in origins
        for target in targets
        if km(origin, target) <= 3
    ]
    assert_same_rows(
        join_within_radius(
            points(spark, "origin", origins), points(spark, "target", targets), 3.0
        ),
        expected,
    )


@pytest.mark.parametrize("elsewhere", [0, 150])
def test_nearest_join_finds_target_at_any_distance(spark, elsewhere):
    rng = random.Random(3)
    targets = random_points(rng, "town", 700, 52, 0, 0.02) + random_points(
        rng, "country", elsewhere, 30, 100, 30
    )
    targets += [
        (f"a twin of {name}", latitude, longitude)
        for name, latitude, longitude in targets[::3]
    ]
    origins = random_points(rng, "near", 100, 52, 0, 0.1) + random_points(
        rng, "far", 150, 0, 170, 85
    )
    expected = []
    for origin in origins:
        distance, name = min((km(origin, target), target[0]) for target in targets)
        expected.append((*origin, name, distance))
    assert_same_rows(
        join_nearest(
            points(spark, "origin", origins), points(spark, "target", targets)
        ),
        expected,
    )


def test_nearest_join_is_empty_without_targets(spark):
    assert join_nearest(
        points(spark, "origin", [("a", 1.0, 1.0)]), points(spark, "target", [])
    ).isEmpty()
