from __future__ import annotations

import random
import re
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import (
    CLASHING_COLUMNS,
    WORDS,
    documents,
    prose,
    reference_connected_components,
)
from uptake_atlas.llm.jaccard import jaccard_groups, remove_near_duplicates
from uptake_atlas.llm.rtree import CountTree
from uptake_atlas.workspace import materialise


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_groups(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    components = reference_connected_components(range(len(sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [(i, len(sets[i]), components[i], degrees[i]) for i in range(len(sets))]


def make_variant_chain(rng, num_words, num_texts):
    """Generate texts by mutating earlier ones, so similarities straddle any threshold and matches form chains."""
    variants = [rng.choices(WORDS, k=num_words)]
    while len(variants) < num_texts:
        variant, pos = list(rng.choice(variants)), rng.randrange(num_words)
        variant[pos : pos + rng.randint(0, 2)] = rng.choices(WORDS, k=rng.randint(0, 2))
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize(
    ("width", "threshold", "part_rows"), [(4, "0.85", 8), (2, "0.5", 128)]
)
def test_jaccard_groups_match_brute_force(spark, width, threshold, part_rows):
    rng = random.Random(width)
    sizes = [(66, 120), (8, 30), (20, 30), (131, 40), (300, 10)]
    texts = [
        text
        for num_words, num_texts in sizes
        for text in make_variant_chain(rng, num_words, num_texts)
    ]
    boilerplate = prose(rng, 2)
    texts += [
        f"{boilerplate} {' '.join(rng.choices(WORDS, k=suffix_words))}"
        for suffix_words in range(40)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "Ba",
        "ba\x0b",
        "ba ke",
        "BA\r\nKE",
        "É",
        "é",
        "ba\xa0ke",
        "\x00",
    ]
    texts += ["ba " * 9, "ba " * 7]
    rng.shuffle(texts)
    groups_df = jaccard_groups(
        documents(spark, enumerate(texts)), width, float(threshold), part_rows
    )
    assert_same_rows(
        groups_df, brute_force_jaccard_groups(texts, width, Fraction(threshold))
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_grouped(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    text_17 = " ".join(WORDS[:17])
    text_20 = " ".join(WORDS[:20])
    text_16 = " ".join(WORDS[4:20])
    rows = [
        (2, text_17),
        (1, text_20),
        (3, text_16),
        (None, text_20),
        (None, "alone"),
        (7, "twice"),
        (7, "twice"),
    ]
    groups_df = jaccard_groups(
        documents(
            spark, [*rows, (7, "other"), (9, long_text), (8, long_text + " end")]
        ),
        1,
        0.85,
    )
    expected = [
        (2, 17, 1, 2),
        (1, 20, 1, 2),
        (3, 16, 3, 0),
        (None, 20, 1, 2),
        (None, 1, None, 0),
        (7, 1, 7, 1),
    ]
    assert_same_rows(
        groups_df,
        [*expected, (7, 1, 7, 1), (7, 1, 7, 0), (9, 200_000, 8, 1), (8, 200_001, 8, 1)],
    )


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    text = prose(random.Random(1))
    rows = [
        (5, text, "a"),
        (3, text + " more", "c"),
        (3, text + " more", "b"),
        (None, text, "a"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = remove_near_duplicates(docs)
    extras = ["mine"] * len(CLASHING_COLUMNS)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df,
        [
            (3, text + " more", "b", *extras),
            (8, None, None, *extras),
            (9, "", None, *extras),
        ],
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    words = random.Random(1).choices(WORDS, k=150)
    texts = [
        " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]])
        for i in range(60_000)
    ]
    docs = materialise(documents(spark, enumerate(texts)))
    start = time.monotonic()
    assert_same_rows(
        jaccard_groups(docs).groupBy("component_id", "n_links").count(),
        [(0, 59_999, 60_000)],
    )
    assert_same_rows(remove_near_duplicates(docs).select("doc_id"), [(0,)])
    # Comparing all 1.8 billion pairs would far exceed this time limit.
    assert time.monotonic() - start < 300


def test_dedup_matches_brute_force_on_dense_clusters(spark):
    texts = make_variant_chain(random.Random(1), 50, 900) + make_variant_chain(
        random.Random(2), 150, 600
    )
    expected = {
        (component,)
        for _, _, component, _ in brute_force_jaccard_groups(texts, 5, Fraction(4, 5))
    }
    assert_same_rows(
        remove_near_duplicates(documents(spark, enumerate(texts))).select("doc_id"),
        expected,
    )


def test_count_tree_search_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(1)
    points = (
        rng.poisson(3, (12, 16)).repeat(50, axis=0) + rng.poisson(0.3, (600, 16))
    ).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    bounds = np.minimum(points[:, None], points).sum(axis=2, dtype=np.int64)
    expected = np.argwhere(5 * bounds >= 4 * (sizes[:, None] + sizes - bounds)).tolist()
    assert (
        sorted(
            map(
                list,
                zip(*CountTree(points, sizes).search(points, sizes, Fraction(4, 5))),
            )
        )
        == expected
    )
