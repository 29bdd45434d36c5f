from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tests import planar
from tests.comparing import assert_same_rows
from tests.tables import with_row_ids, polygon_json, square
from uptake_atlas.plans.areas.authorities import dissolve_old_authorities


def count_edges(rings):
    return Counter(
        tuple(sorted(map(tuple, edge)))
        for ring in rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    )


def test_dissolve_equals_union_of_members_with_holes_islands_and_touching_corners(
    spark, tables
):
    rng = random.Random(1)
    cells = list(product(range(26), range(13)))
    # Assign authorities in concentric squares on the left half of the grid and at random on the right half.
    authority_by_cell = {
        (x, y): str(max(abs(x - 6), abs(y - 6)) % 2) if x < 13 else rng.choice("aab")
        for x, y in cells
    }
    rings = {
        cell: [list(cell), *square(*cell)][:: rng.choice((1, -1))] for cell in cells
    }
    data_dir = tables(
        boundary_features=with_row_ids(
            ("lsoa", str(cell), None, polygon_json(rings[cell])) for cell in cells
        ),
        lsoa_deprivation=[(str(cell), None, authority_by_cell[cell]) for cell in cells],
    )
    outlines = dissolve_old_authorities(spark, data_dir).collect()
    assert {row.la_code: row.lsoa_count for row in outlines} == Counter(
        authority_by_cell.values()
    )
    for row in outlines:
        polygons, members = planar.parse_polygons(row.geometry), [
            cell for cell in cells if authority_by_cell[cell] == row.la_code
        ]
        boundary_edges = {
            edge: 1
            for edge, count in count_edges(rings[cell] for cell in members).items()
            if count % 2
        }
        assert count_edges(
            ring for polygon in polygons for ring in polygon
        ) == boundary_edges and row.outline_edges == len(boundary_edges)
        assert [
            (x, y) for x, y in cells if planar.contains(polygons, x + 0.5, y + 0.5)
        ] == members
        assert planar.area(polygons) == pytest.approx(len(members))
        assert all(
            len(set(map(tuple, ring))) == len(ring) - 1
            for polygon in polygons
            for ring in polygon
        )


def test_duplicate_lsoas_use_first_valid_shape_and_lowest_authority_code(spark, tables):
    octant = polygon_json([[0, 0], [90, 0], [0, 90], [0, 0]])
    features = [
        ("a", None),
        ("a", octant),
        ("a", polygon_json(square(5, 5))),
        ("b", octant),
        ("c", octant),
        ("d", octant),
    ]
    data_dir = tables(
        boundary_features=with_row_ids(
            ("lsoa", code, None, shape) for code, shape in [*features, (None, octant)]
        ),
        lsoa_deprivation=[
            (code, None, la_code)
            for code, la_code in [*zip("aabc", "YXTT"), ("a", None), ("d", None)]
        ],
    )
    outlines = dissolve_old_authorities(spark, data_dir)
    actual = outlines.selectExpr(*outlines.columns[:-1], "geometry IS NULL")
    assert_same_rows(
        actual, [("X", 1, 3, 1.5 * math.pi * 6371, False), ("T", 2, 0, 0.0, True)]
    )
