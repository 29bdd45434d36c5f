from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np

from tests.comparing import assert_same_rows, collect_rows
from uptake_atlas.llm.linking import (
    PartLimit,
    replicate_to_tiles,
    map_tiles_in_waves,
    tile_pair_mask,
    assign_sub_blocks,
)
from uptake_atlas.workspace import materialise


def pairs_of(tile):
    indices = np.arange(len(tile["node"]))
    pairs = np.sort(
        tile["node"][np.argwhere(tile_pair_mask(tile, indices[:, None], indices))],
        axis=1,
    )
    return {"node": pairs[:, 0], "other": pairs[:, 1]}


def build_tiles(spark, limit, residents, core):
    nodes_df = spark.range(200).selectExpr(
        "id DIV 200 AS home", "id AS node", "10 AS size", f"id < {residents} resident"
    )
    nodes_df = materialise(nodes_df)
    return materialise(
        replicate_to_tiles(
            assign_sub_blocks(nodes_df, nodes_df.filter(core), limit)
        ).selectExpr("*", "10 AS size")
    )


def test_non_resident_rows_are_replicated_only_to_pair_with_resident_rows(spark):
    tiles = build_tiles(spark, PartLimit(100, 10), residents=5, core="node < 0")
    replica_counts = Counter(
        node for (node,) in collect_rows(tiles.filter("NOT resident").select("node"))
    )
    assert replica_counts == dict.fromkeys(range(5, 200), 1)


def test_waves_are_bounded_in_size_and_compare_each_required_pair_once(spark):
    limit = PartLimit(100, 10, wave=15_000)
    wave_sizes = []
    tiles = build_tiles(spark, limit, residents=30, core="node % 4 = 0")

    def record_wave_size(wave_df):
        wave_sizes.append(10 * wave_df.count())
        return wave_df

    expected = [
        (a, b) for a, b in combinations(range(200), 2) if a < 30 and (a % 4 or b % 4)
    ]
    assert_same_rows(
        map_tiles_in_waves(
            tiles, limit, record_wave_size, pairs_of, "node long, other long"
        ),
        expected,
    )
    assert len(wave_sizes) > 1 and max(wave_sizes) < 1.2 * limit.wave
