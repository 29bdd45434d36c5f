"""Edit-distance fingerprints and near-duplicate clustering.

This catches near-duplicates that word shingles miss, such as short texts with typos or OCR errors. Texts that share an
LSH band key become candidate pairs, which are then verified by exact edit distance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.arrays import to_list_array
from uptake_atlas.llm.corpus import Columns, select_keyed_texts, map_texts, text_udf
from uptake_atlas.llm.edit_bands import compute_band_keys
from uptake_atlas.llm.edit_embedding import CELLS, EditEmbedding, is_within_edits
from uptake_atlas.llm.edit_sieve import may_be_within_edits
from uptake_atlas.llm.linking import (
    PART_ROWS,
    PartLimit,
    Tile,
    find_component_roots,
    connected_to_probe,
    build_core_links,
    deduplicate_sketches,
    find_block_cores,
    assign_blocks,
    replicate_to_tiles,
    map_tiles_in_waves,
    tile_pair_mask,
    assign_sub_blocks,
    with_texts,
)
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.workspace import materialise

CHARS_PER_EDIT = 20

# A block takes as many steps as its longest text, so large blocks amortise that cost best.
_BLOCK_BYTES = 1 << 24
_CHARS_PER_PART = 1 << 22
_MISSES_BEFORE_PREFILTER = 8
# Each text is replicated to all of its tiles. Cap the replicas on disk at any time at this fraction of a large corpus.
_WAVE_SHARE, _LEAST_WAVE_CHARS = 0.4, 1 << 28


def fingerprint(text: Column, seed: int = 0) -> Column:
    """Compute a binary fingerprint of the full text. Equal texts get equal fingerprints; null is treated as empty."""
    embedding = EditEmbedding(seed)
    fingerprint_udf = text_udf(
        lambda texts: list(map(bytes, embedding.fingerprints(texts))),
        "binary",
        _BLOCK_BYTES,
    )
    return fingerprint_udf(F.coalesce(text, F.lit("")))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint cells: 1 for equal texts, below about 0.1 for unrelated ones."""
    cells = (F.split(F.decode(side, "ISO-8859-1"), "") for side in (left, right))
    return (
        F.size(F.array_remove(F.zip_with(*cells, lambda x, y: x == y), False)) / CELLS
    )


def cluster_near_duplicates(
    docs: DataFrame,
    chars_per_edit: int = CHARS_PER_EDIT,
    seed: int = 0,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Cluster near-duplicate texts by edit distance.

    Returns ``row_key``, ``doc_id``, ``n_chars``, ``fingerprint`` and ``class_id`` (the smallest id in the cluster) for
    each row.

    Two texts of any length are near-duplicates if they differ by at most one edit per ``chars_per_edit`` characters of
    the shorter one. Clusters are the connected components of these pairs. There are no false positives. Each pair is
    found with high probability, and exact duplicates always are, including duplicate rows and null or empty texts. The
    LSH bands are tuned for the default, so recall drops at higher edit rates.

    A cluster with only null ids has a null ``class_id``. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    if chars_per_edit < 1:
        raise ValueError("chars_per_edit must be at least 1.")
    embedding = EditEmbedding(seed)

    def compute_sketches(texts: list[str]) -> Columns:
        fingerprints = embedding.fingerprints(texts)
        band_keys = compute_band_keys(texts, seed)
        return {
            "fingerprint": list(map(bytes, fingerprints)),
            "bands": to_list_array(band_keys.ravel(), list(map(len, band_keys))),
        }

    texts = select_keyed_texts(docs).withColumns(
        {"digest": F.unhex(F.md5("text")), "size": F.length("text").cast("long")}
    )
    sketches = materialise(
        map_texts(
            texts,
            compute_sketches,
            "fingerprint binary, bands array<long>",
            _BLOCK_BYTES,
        )
    )
    nodes = deduplicate_sketches(sketches.drop("fingerprint"))

    def fetch_texts(members: DataFrame) -> DataFrame:
        return with_texts(members.drop("size"), nodes, docs, "size", "bands")

    band_entries = nodes.filter(F.col("size") >= chars_per_edit).select(
        F.explode("bands").alias("key"), "node", "size"
    )
    block_members = assign_blocks(
        band_entries, lambda size: size - F.floor(size / (chars_per_edit + 1))
    )
    wave_chars = max(
        int(_WAVE_SHARE * (sketches.agg(F.sum("size")).first()[0] or 0)),
        _LEAST_WAVE_CHARS,
    )
    limit = PartLimit(_CHARS_PER_PART, part_rows, wave_chars)
    verify = partial(_verify_candidates, chars_per_edit)
    cores = find_block_cores(
        block_members, limit, fetch_texts, partial(connected_to_probe, verify)
    )
    candidates = materialise(
        replicate_to_tiles(
            assign_sub_blocks(block_members, cores, limit).join(
                nodes.select("node", "size"), "node"
            )
        )
    )
    edges = map_tiles_in_waves(
        candidates, limit, fetch_texts, verify, "node long, leader long"
    )
    edges = edges.unionByName(build_core_links(cores).drop("links"))
    nodes_with_roots = nodes.join(find_component_roots(nodes, edges), "node", "left")
    clusters = nodes_with_roots.select(
        "digest", F.coalesce("head", "row_key").doc_id.alias("class_id")
    )
    clustered = skew_join(sketches.drop("bands"), clusters, "digest")
    return clustered.selectExpr(
        "row_key", "row_key.doc_id", "size AS n_chars", "fingerprint", "class_id"
    )


def _verify_candidates(chars_per_edit: int, tile: Tile) -> Columns:
    """Verify a tile's candidate pairs and merge matches into clusters, skipping pairs that are already connected.

    Pairs that share the most bands are checked first. After several misses, the rest are prefiltered in one batch.
    """
    sizes = tile["size"]
    bands = np.stack(tile["bands"])
    roots = np.arange(len(tile["node"]))
    edit_limits = np.minimum.outer(sizes, sizes) // chars_per_edit
    is_eligible = tile_pair_mask(tile, roots[:, None], roots) & (
        np.abs(sizes[:, None] - sizes) <= edit_limits
    )
    shared_bands = (bands[:, None] == bands).sum(axis=2) * is_eligible
    pairs = np.argwhere(shared_bands)[
        np.argsort(shared_bands[shared_bands > 0])
    ].tolist()
    misses = 0
    while pairs:
        left, right = pairs.pop()
        if roots[left] == roots[right]:
            continue
        if is_within_edits(
            tile["text"][left], tile["text"][right], int(edit_limits[left, right])
        ):
            roots[roots == roots[right]] = roots[left]
        elif (misses := misses + 1) == _MISSES_BEFORE_PREFILTER and pairs:
            remaining = np.array(pairs)
            remaining = remaining[np.not_equal(*roots[remaining.T])]
            pairs = remaining[
                may_be_within_edits(
                    tile["text"], remaining, edit_limits[tuple(remaining.T)]
                )
            ].tolist()
    is_non_root = roots != np.arange(len(roots))
    return {
        "node": tile["node"][is_non_root],
        "leader": tile["node"][roots[is_non_root]],
    }
