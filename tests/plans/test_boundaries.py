from __future__ import annotations

import json
import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests import planar
from tests.comparing import assert_same_rows, run_reference_query
from tests.tables import with_row_ids, polygon_json, square, read_table_rows
from uptake_atlas.plans.boundaries.files import refresh_boundary_files, scan_geojson
from uptake_atlas.plans.boundaries.simplify import (
    simplify_boundaries,
    simplify_shared_borders,
)
from uptake_atlas.plans.boundaries.store import (
    build_boundary_store,
    export_geojson_features,
)
from uptake_atlas.sinks.datasets import read_published

PROPERTIES = {
    "lsoa": ["LSOA11CD", "LSOA11NM"],
    "la": ["LAD21CD", "LAD21NM"],
    "ics": ["STP21CD", "STP21NM"],
}


@pytest.fixture(params=["awkward_dir", "larger_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_boundary_files(data_dir):
    """Yield ``(file, is_stale, features)`` for each source file; ``features`` is None if the file is unreadable."""
    files = [
        file
        for file in read_table_rows(data_dir, "data_files")
        if file["dataset"] in PROPERTIES
    ]
    targets = [file for file in files if file["kind"] == "target"]
    for file in (file for file in files if file["kind"] == "source"):
        matching_targets = [
            target
            for target in targets
            if (target["folder"], target["dataset"])
            == (file["folder"], file["dataset"])
        ]
        try:
            features = json.loads(file["content"] or "")["features"]
        except json.JSONDecodeError:
            features = None
        yield file, all(
            target["modified_at"] < file["modified_at"] for target in matching_targets
        ), features


def expected_feature_rows(file, features):
    for feature_no, feature in enumerate(features or [], 1):
        property_values = [
            (feature["properties"] or {}).get(name)
            for name in PROPERTIES[file["dataset"]]
        ]
        geometry = feature["geometry"]
        shape = (
            (geometry["type"], planar.parse_polygons(json.dumps(geometry)))
            if planar.is_valid_geometry(geometry)
            else None
        )
        yield (
            file["file_id"],
            feature_no,
            file["folder"],
            file["dataset"],
            *property_values,
        ), shape


def test_only_stale_files_are_stored_and_every_file_is_logged(spark, data_dir, out_dir):
    expected, expected_log = [], []
    for file, is_stale, features in read_boundary_files(data_dir):
        expected_log.append(
            (
                file["file_id"],
                (
                    "up_to_date"
                    if not is_stale
                    else "unreadable" if features is None else "updated"
                ),
            )
        )
        if is_stale:
            expected += [
                (*row, shape and planar.wkb_hex(*shape))
                for row, shape in expected_feature_rows(file, features)
            ]
    assert_same_rows(refresh_boundary_files(spark, data_dir, out_dir), expected)
    assert_same_rows(
        read_published(spark, f"{out_dir}/boundary_file_log").select(
            "file_id", "outcome"
        ),
        expected_log,
    )
    unreadable_df = read_published(
        spark, f"{out_dir}/unreadable_boundary_files"
    ).select("file_id", "outcome")
    assert_same_rows(
        unreadable_df, [entry for entry in expected_log if entry[1] == "unreadable"]
    )


def test_scan_returns_features_of_all_readable_files(spark, data_dir):
    expected = [
        (*row, shape and sum(len(ring) for rings in shape[1] for ring in rings))
        for file, _, features in read_boundary_files(data_dir)
        for row, shape in expected_feature_rows(file, features)
    ]
    assert_same_rows(scan_geojson(spark, data_dir).drop("status"), expected)


def test_invalid_features_are_quarantined_with_error_status(
    spark, awkward_dir, out_dir
):
    build_boundary_store(spark, awkward_dir, out_dir)
    invalid_rows = [
        row
        for row in run_reference_query(awkward_dir, "parsed_boundaries")
        if row["status"] != "ok"
    ]
    store_df = read_published(spark, f"{out_dir}/boundary_store")
    quarantined_df = store_df.filter("status != 'ok'").select(
        "feature_id", "status", "geometry"
    )
    assert_same_rows(
        quarantined_df,
        [(row["feature_id"], row["status"], row["geometry"]) for row in invalid_rows],
    )


def test_exported_features_preserve_source_geometry(spark, data_dir):
    features = [
        json.loads(row.feature)
        for row in export_geojson_features(spark, data_dir).collect()
    ]
    exported = {
        feature["properties"]["feature_id"]: feature["geometry"] for feature in features
    }
    assert exported == {
        row["feature_id"]: json.loads(row["geometry"])
        for row in run_reference_query(data_dir, "shapes")
    }


def test_ring_simplification_matches_naive_visvalingam_whyatt(spark, data_dir):
    def simplify_ring(ring, keep_ratio):
        target_vertices = max(3, math.ceil((len(ring) - 1) * keep_ratio))
        ring, grid_points = list(ring), [
            [round(coordinate * 10**6) for coordinate in point] for point in ring
        ]
        while len(ring) - 1 > target_vertices:
            min_area_index = min(
                range(1, len(ring) - 1),
                key=lambda index: abs(planar.turn(*grid_points[index - 1 : index + 2])),
            )
            del ring[min_area_index], grid_points[min_area_index]
        return ring

    keep_ratios = {"la": Fraction("0.2141"), "ics": Fraction("0.0475")}
    expected = []
    for row in (
        row
        for row in run_reference_query(data_dir, "shapes")
        if row["layer"] in keep_ratios
    ):
        simplified = [
            [simplify_ring(ring, keep_ratios[row["layer"]]) for ring in rings]
            for rings in row["polygons"]
        ]
        point_counts = [
            sum(len(ring) for rings in shape for ring in rings)
            for shape in (row["polygons"], simplified)
        ]
        expected.append(
            (
                row["feature_id"],
                row["layer"],
                *point_counts,
                planar.wkb_hex(row["geometry_type"], simplified),
            )
        )
    assert_same_rows(simplify_boundaries(spark, data_dir), expected)


def make_wavy_tiles(grid_size):
    """Yield unit tile rings with jittered shared borders, each with a random start vertex and winding order."""
    rng = random.Random(1)

    def make_border(start, end):
        if end < start:
            return make_border(end, start)[::-1]
        (x0, y0), (x1, y1), jitter_rng = start, end, random.Random(str((start, end)))
        max_jitter = (
            0
            if {x0, x1} in ({0}, {grid_size}) or {y0, y1} in ({0}, {grid_size})
            else 0.04
        )
        offsets = [
            (step / 12, jitter_rng.uniform(-max_jitter, max_jitter))
            for step in range(1, 12)
        ]
        interior_points = [
            (
                x0 + along * (x1 - x0) + across * (y1 - y0),
                y0 + along * (y1 - y0) + across * (x1 - x0),
            )
            for along, across in offsets
        ]
        return [start, *interior_points, end]

    for x in range(grid_size):
        for y in range(grid_size):
            ring = [
                point
                for edge in pairwise(map(tuple, square(x, y, 1)))
                for point in make_border(*edge)[:-1]
            ]
            start = rng.randrange(len(ring))
            yield [*ring[start:], *ring[: start + 1]][:: rng.choice([1, -1])]


def run_simplification(spark, tables, shapes, keep_ratio):
    features = with_row_ids(
        ("la", f"code {index}", None, polygon_json(*rings))
        for index, rings in enumerate(shapes)
    )
    rows = simplify_shared_borders(
        spark, tables(boundary_features=features), {"la": Decimal(keep_ratio)}
    ).collect()
    return [planar.parse_polygons(row.geometry)[0] for row in sorted(rows)]


def count_edges(shapes):
    return Counter(
        tuple(sorted(map(tuple, edge)))
        for rings in shapes
        for ring in rings
        for edge in pairwise(ring)
    )


def test_simplification_leaves_no_gaps_or_overlaps(spark, tables):
    shapes = [[ring] for ring in make_wavy_tiles(5)]
    island = [
        [2.5 + 0.2 * math.cos(angle / 2), 2.5 + 0.2 * math.sin(angle / 2)]
        for angle in range(12)
    ]
    shapes[12].append([*island, island[0]])
    shapes.append([[*island[5:], *island[:6]][::-1]])
    simplified = run_simplification(spark, tables, shapes, "0.3")

    points_before, points_after = (
        sum(len(ring) for rings in layer for ring in rings)
        for layer in (shapes, simplified)
    )
    assert points_after / points_before == pytest.approx(0.3, abs=0.01)
    assert [len(rings) for rings in simplified] == [len(rings) for rings in shapes]
    assert all(planar.area([rings]) > 0 for rings in simplified)
    edge_counts = count_edges(simplified)
    exterior_edges = [edge for edge, count in edge_counts.items() if count != 2]
    assert all({0, 5} & set(point) for edge in exterior_edges for point in edge)
    assert sum(planar.area([rings]) for rings in simplified) == pytest.approx(25)
    assert not any(planar.edges_cross(*pair) for pair in combinations(edge_counts, 2))


def test_simplified_polygon_does_not_cover_nearby_island(spark, tables):
    coastline = [
        [0, 0],
        [1, 0],
        [2, 0.5],
        [3, 0],
        [5, -9],
        [7, 0],
        [8, 0.5],
        [9, 0],
        [10, 0],
    ]
    mainland = [*coastline, [10, 30], [0, 30], [0, 0]]
    island = square(1.9, 0.1, 0.1)
    simplified_mainland, simplified_island = run_simplification(
        spark, tables, [[mainland], [island]], "0.6"
    )
    assert [8, 0.5] not in simplified_mainland[0]
    assert not any(
        planar.contains([simplified_mainland], *point) for point in simplified_island[0]
    )


def test_simplification_preserves_features_and_adjacency(spark, tables, data_dir):
    rows = simplify_shared_borders(spark, data_dir).collect()
    simplified_dir = tables(
        boundary_features=[
            (row.feature_id, row.layer, row.area_code, None, row.geometry)
            for row in rows
        ]
    )

    def get_features_and_neighbours(input_dir):
        pairs = {
            (row["layer"], row["code_a"], row["code_b"])
            for row in run_reference_query(input_dir, "area_neighbours")
        }
        return {
            row["feature_id"] for row in run_reference_query(input_dir, "shapes")
        }, pairs

    assert get_features_and_neighbours(simplified_dir) == get_features_and_neighbours(
        data_dir
    )
    assert sum(row.points_after for row in rows) < sum(
        row.points_before for row in rows
    )
