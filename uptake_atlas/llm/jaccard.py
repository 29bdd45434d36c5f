"""Exact Jaccard similarity self-join on the word shingles of documents, using R-trees over count vectors.

A single tree over the whole corpus would prune nothing and would not fit in one task, so the points are partitioned
into many small trees. Similar sets share at least one of their rarest shingles (prefix filtering), and ``linking``
uses those shingles as blocking keys to build tiles. Within a tile, the R-tree selects candidate pairs by their count
vectors, and only the candidates' texts are fetched and verified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.arrays import (
    to_code_points,
    distinct,
    hash_ngrams,
    hash_words,
    to_list_array,
    owners,
    find_run_starts,
    translate,
)
from uptake_atlas.llm.corpus import (
    Columns,
    pack_keyed_rows,
    select_keyed_texts,
    map_texts,
    iter_text_blocks,
)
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
    map_tiles,
    tile_pair_mask,
    assign_sub_blocks,
    with_texts,
)
from uptake_atlas.llm.rtree import CountTree, is_similar
from uptake_atlas.operators.joins import skew_join
from uptake_atlas.workspace import materialise

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_FREQUENCY_TABLE_SIZE = 1 << 22
_SHINGLES_PER_COUNT_BATCH = 1 << 21
_SHINGLES_PER_GROUP = 4
_SHINGLES_PER_PART = 1 << 18
_SHINGLES_PER_MATMUL = 1 << 13


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Texts are split on ASCII whitespace, and only A to Z are lower-cased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter document has a single shingle of all its words. Two rows
    are linked if their Jaccard similarity is at least ``threshold``, so duplicate rows are linked too.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null. A text with no
    words has no links. Shingles are compared by their 64-bit hashes.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_groups(
        docs, shingle_words, threshold, part_rows, count_links=True
    )
    return grouped.selectExpr(
        "row_key.doc_id", "size AS n_shingles", "head.doc_id AS component_id", "n_links"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first document of each ``jaccard_groups`` component, deduplicating rows with the same id and text.

    Links are not counted, so this is cheaper than ``jaccard_groups`` on very large groups.
    """
    grouped = _assign_groups(
        docs, shingle_words, threshold, PART_ROWS, count_links=False
    )
    representative_keys = materialise(
        grouped.filter("row_key = head").select("row_key")
    )
    keyed_rows = pack_keyed_rows(docs).withColumn(
        "rest", F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = keyed_rows.groupBy("row_key").agg(
        F.min_by("row", "rest").alias("row")
    )
    return deduplicated.join(
        representative_keys.distinct(), "row_key", "left_semi"
    ).select("row.*")


def build_shingle_sets(texts: Sequence[str], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    code_points, text_offsets = to_code_points(texts)
    words = hash_words(translate(code_points, _word_symbol), text_offsets)
    ngram_hashes = hash_ngrams(words.hashes, shingle_words)
    return [
        (
            distinct(ngram_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else hash_ngrams(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    part_rows: int,
    count_links: bool,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_keyed_texts(docs)
    sketch_fn = partial(
        _build_sketches,
        shingle_words,
        exact_threshold,
        _estimate_shingle_frequencies(texts.select("text"), shingle_words),
    )
    sketches = materialise(
        map_texts(
            texts,
            sketch_fn,
            "digest binary, size long, counts binary, rarest array<long>",
        )
    )
    nodes = deduplicate_sketches(sketches.filter("size > 0"))

    prefix_entries = nodes.select(F.explode("rarest").alias("key"), "node", "size")
    block_members = assign_blocks(
        prefix_entries, lambda size: F.floor(size * float(exact_threshold))
    )
    part_limit = PartLimit(_SHINGLES_PER_PART, part_rows)
    fetch_texts = partial(with_texts, nodes=nodes, docs=docs)
    find_connected = partial(
        connected_to_probe,
        partial(_find_and_verify_candidates, shingle_words, exact_threshold),
    )
    cores = find_block_cores(
        block_members,
        part_limit,
        fetch_texts,
        (
            partial(_find_clique, shingle_words, exact_threshold)
            if count_links
            else find_connected
        ),
    )

    points = replicate_to_tiles(
        assign_sub_blocks(block_members, cores, part_limit).join(
            nodes.select("node", "size", "counts"), "node"
        )
    )
    candidates = materialise(
        map_tiles(
            points,
            partial(_find_candidates, exact_threshold),
            "tile long, node long, partners binary",
        )
    )
    verified = map_tiles(
        fetch_texts(candidates),
        partial(_verify_candidates, shingle_words, exact_threshold),
        "node long, leader long, links long",
    )
    links = materialise(verified.unionByName(build_core_links(cores)))

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = nodes.join(degrees, "node", "left").join(
        find_component_roots(nodes, links), "node", "left"
    )
    digest_components = node_components.selectExpr(
        "digest",
        "coalesce(head, row_key) AS head",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    row_components = skew_join(
        sketches.select("digest", "row_key", "size"),
        digest_components,
        "digest",
        "left",
    )
    return row_components.selectExpr(
        "row_key",
        "size",
        "coalesce(head, row_key) AS head",
        "coalesce(links, 0) AS n_links",
    )


def _word_symbol(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return ord(character.lower() if character.isascii() else character) + 1


def _cells(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return (shingles & np.uint64(n_buckets - 1)).view(np.int64)


def _estimate_shingle_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a fixed-size table, indexed by shingle hash, that ranks shingles from rare to common in the corpus.

    A shingle is counted only when it repeats within a batch of documents, so the many unique shingles are never
    shuffled. The ranking does not affect the resulting links, but a good one stops boilerplate from putting
    unrelated documents in the same block.
    """

    def count_repeats(buffer: list[np.ndarray]) -> pa.RecordBatch:
        sorted_hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *buffer]))
        buckets = np.sort(
            _cells(
                sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
                _FREQUENCY_TABLE_SIZE,
            )
        )
        starts = find_run_starts(buckets)
        return pa.record_batch(
            {"cell": buckets[starts], "repeats": np.diff(starts, append=len(buckets))}
        )

    def count_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in iter_text_blocks(batches):
            buffer.append(
                np.concatenate(
                    build_shingle_sets(block["text"].to_pylist(), shingle_words)
                )
            )
            if sum(map(len, buffer)) >= _SHINGLES_PER_COUNT_BATCH:
                yield count_repeats(buffer)
                buffer = []
        yield count_repeats(buffer)

    rank = F.ceil(F.log2(F.sum("repeats") + 1)).cast("byte").alias("rank")
    partial_counts = texts.mapInArrow(
        count_partition_repeats, "cell long, repeats long"
    )
    bucket_ranks = (
        partial_counts.groupBy(F.col("cell").cast("int").alias("cell"))
        .agg(rank)
        .toArrow()
    )
    frequency_table = np.zeros(_FREQUENCY_TABLE_SIZE, np.int8)
    frequency_table[bucket_ranks["cell"].to_numpy()] = bucket_ranks["rank"].to_numpy()
    return frequency_table


def _build_sketches(
    shingle_words: int, threshold: Fraction, commonness: np.ndarray, texts: list[str]
) -> Columns:
    shingle_sets = build_shingle_sets(texts, shingle_words)
    prefixes = []
    for shingles in shingle_sets:
        max_unshared = (
            len(shingles)
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        order = np.argsort(
            commonness[_cells(shingles, _FREQUENCY_TABLE_SIZE)], kind="stable"
        )
        prefixes.append(shingles[order[: max_unshared + 1]].view(np.int64))
    return {
        "digest": [
            blake2b(shingles.tobytes(), digest_size=16).digest()
            for shingles in shingle_sets
        ],
        "size": list(map(len, shingle_sets)),
        "counts": list(map(_count_vector, shingle_sets)),
        "rarest": to_list_array(np.concatenate(prefixes), list(map(len, prefixes))),
    }


def _count_vector(shingles: np.ndarray) -> bytes:
    """Count the shingles in each hash bucket.

    The number of buckets must grow with the set size to distinguish unrelated sets. It is a power of two so that
    a vector can be folded into fewer buckets.
    """
    n_buckets = max(16, 1 << ((len(shingles) - 1) // _SHINGLES_PER_GROUP).bit_length())
    return _clip_to_uint8(
        np.bincount(_cells(shingles, n_buckets), minlength=n_buckets)
    ).tobytes()


def _clip_to_uint8(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 255).astype(np.uint8)


def _find_candidates(threshold: Fraction, tile: Tile) -> Columns:
    """Return the tile's nodes that are in a candidate pair, each with a bitmap of its partners among those nodes."""
    n_buckets = min(map(len, tile["counts"]))
    points = np.empty((len(tile["node"]), n_buckets), np.uint8)
    for row, packed_counts in enumerate(tile["counts"]):
        counts = np.frombuffer(packed_counts, np.uint8)
        points[row] = (
            counts
            if len(counts) == n_buckets
            else _clip_to_uint8(counts.reshape(-1, n_buckets).sum(axis=0))
        )
    indexed_rows = np.flatnonzero(tile["resident"])
    if not len(indexed_rows):
        return {}
    query_rows, matches = CountTree(
        points[indexed_rows], tile["size"][indexed_rows]
    ).search(points, tile["size"], threshold)
    pair_mask = np.zeros((len(points), len(points)), bool)
    pair_mask[query_rows, indexed_rows[matches]] = tile_pair_mask(
        tile, query_rows, indexed_rows[matches]
    )
    candidate_rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    partners = [
        np.packbits(pair_mask[row, candidate_rows]).tobytes() for row in candidate_rows
    ]
    return {
        "tile": tile["tile"][candidate_rows],
        "node": tile["node"][candidate_rows],
        "partners": partners,
    }


def _verify_candidates(shingle_words: int, threshold: Fraction, tile: Tile) -> Columns:
    """Verify candidate pairs and return each linked node's component root and linked-row count within the tile."""
    shingle_sets = build_shingle_sets(tile["text"], shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    bitmaps = np.frombuffer(b"".join(tile["partners"]), np.uint8).reshape(
        len(shingle_sets), -1
    )
    candidate_mask = np.unpackbits(bitmaps, axis=1, count=len(shingle_sets)).view(bool)
    adjacency = candidate_mask & is_similar(
        _intersection_sizes(shingle_sets), sizes[:, None], sizes, threshold
    )
    adjacency = adjacency | adjacency.T
    roots = np.arange(len(shingle_sets))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)],
            roots,
        )
    has_links = adjacency.any(axis=1)
    return {
        "node": tile["node"][has_links],
        "leader": tile["node"][roots[has_links]],
        "links": adjacency[has_links] @ tile["copies"],
    }


def _find_and_verify_candidates(
    shingle_words: int, threshold: Fraction, tile: Tile
) -> Columns:
    counts = list(map(_count_vector, build_shingle_sets(tile["text"], shingle_words)))
    candidates = _find_candidates(threshold, {**tile, "counts": counts})
    is_candidate = np.isin(tile["node"], candidates["node"])
    if not is_candidate.any():
        return {"node": candidates["node"], "leader": candidates["node"]}
    return _verify_candidates(
        shingle_words,
        threshold,
        {
            **candidates,
            "text": tile["text"][is_candidate],
            "copies": tile["copies"][is_candidate],
        },
    )


def _find_clique(shingle_words: int, threshold: Fraction, tile: Tile) -> np.ndarray:
    """Flag the sets close enough to the probes' consensus that any two link, even if they deviate in different ways."""
    shingle_sets = build_shingle_sets(tile["text"], shingle_words)
    is_probe = tile["probe"] > 0
    shingles, probe_counts = np.unique(
        np.concatenate(list(compress(shingle_sets, is_probe))), return_counts=True
    )
    consensus = shingles[2 * probe_counts > is_probe.sum()]
    overlaps = np.array(
        [
            np.isin(shingle_set, consensus, assume_unique=True).sum()
            for shingle_set in shingle_sets
        ]
    )
    deviation = (len(consensus) - overlaps) * threshold.denominator + (
        tile["size"] - overlaps
    ) * threshold.numerator
    return 2 * deviation <= len(consensus) * (
        threshold.denominator - threshold.numerator
    )


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as incidence matrix products. Only off-diagonal entries are meaningful."""
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    rows = owners(list(map(len, shingle_sets)))[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _SHINGLES_PER_MATMUL):
        in_chunk = columns // _SHINGLES_PER_MATMUL == start // _SHINGLES_PER_MATMUL
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_MATMUL, n_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
