from __future__ import annotations

import random
from bisect import bisect_left
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import WORDS, documents, edit_distance, mistyped, prose
from uptake_atlas.llm.edit_bands import compute_band_keys
from uptake_atlas.llm.edit_embedding import CELLS, EditEmbedding, is_within_edits
from uptake_atlas.llm.edit_sieve import may_be_within_edits
from uptake_atlas.llm.fingerprints import (
    CHARS_PER_EDIT,
    fingerprint,
    fingerprint_similarity,
    cluster_near_duplicates,
)


def reworded(rng, text, edits):
    """Replace as many words with random synthetic ones as the edit distance budget ``edits`` allows."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), len(words)):
        replacement = rng.choice(WORDS)
        if edits and (cost := edit_distance(words[i], replacement)) <= edits:
            words[i], edits = replacement, edits - cost
    return " ".join(words)


def with_header(rng, text, edits):
    return "#" * edits + text


def test_is_within_edits_matches_reference_edit_distance():
    rng = random.Random(1)
    for _ in range(3000):
        left = "".join(rng.choices("ab😀", k=rng.randint(0, 16)))
        right = mistyped(rng, left, rng.randint(0, 8))
        limit = rng.randint(0, 6)
        assert is_within_edits(left, right, limit) == (
            edit_distance(left, right) <= limit
        ), (left, right, limit)


def test_is_within_edits_is_exact_at_large_limits():
    rng = random.Random(1)
    for _ in range(100):
        left = "".join(rng.choices("ab😀 ", k=rng.randint(50, 250)))
        right = mistyped(
            rng,
            left[rng.randint(0, 20) :] + "b" * rng.randint(0, 20),
            rng.randint(1, 40),
        )
        distance = edit_distance(left, right)
        assert is_within_edits(left, right, distance) and not is_within_edits(
            right, left, distance - 1
        ), (left, right)


def test_prefilter_has_no_false_negatives_and_few_false_positives():
    rng, texts, distances = random.Random(1), [], []
    for _ in range(200):
        text = prose(rng, 10)[: rng.randint(900, 1000)]
        near_duplicate = mistyped(
            rng,
            text[rng.randint(0, 80) :] + "b" * rng.randint(0, 80),
            rng.randint(20, 60),
        )
        texts += [text, near_duplicate]
        distances.append(
            bisect_left(
                range(300), True, key=partial(is_within_edits, text, near_duplicate)
            )
        )
    pairs = np.arange(400).reshape(-1, 2)
    limits = np.array(distances)
    assert may_be_within_edits(texts, pairs, limits).all()
    assert may_be_within_edits(texts, pairs, limits // 2).mean() < 0.1


def test_fingerprints_are_independent_of_batching():
    texts = [
        "",
        "a",
        "\n",
        "ÿ😀",
        *(prose(random.Random(n_lines), n_lines) for n_lines in range(1, 30)),
    ]
    embedding = EditEmbedding()
    batched = embedding.fingerprints(texts)
    assert np.array_equal(
        batched, np.vstack([embedding.fingerprints([text]) for text in texts])
    )
    assert len(set(map(bytes, batched))) == len(texts)
    assert np.array_equal(
        compute_band_keys(texts),
        np.vstack([compute_band_keys([text]) for text in texts]),
    )


@pytest.mark.parametrize("edited", [mistyped, reworded, with_header])
@pytest.mark.parametrize(
    ("count", "lines", "chars"),
    [(400, (1, 1), 40), (400, (1, 20), None), (50, (60, 70), None)],
)
def test_band_keys_reach_90_percent_recall_at_max_edit_distance(
    edited, count, lines, chars
):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(*lines))[:chars] for _ in range(count)]
    near_duplicates = [edited(rng, text, len(text) // CHARS_PER_EDIT) for text in texts]
    original_keys = compute_band_keys(texts)
    duplicate_keys = compute_band_keys(near_duplicates)
    assert (original_keys == duplicate_keys).any(axis=1).mean() >= 0.9
    assert not (original_keys == np.roll(original_keys, 1, axis=0)).any()


def test_fingerprint_similarity_tracks_fraction_of_unchanged_text(spark):
    text, other_text = (prose(random.Random(seed), 400)[:45_000] for seed in (1, 2))
    pairs = [
        (text, text),
        (None, ""),
        (text, text[:30_000] + other_text[30_000:]),
        (text, other_text),
        (text, ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    similarity_df = pairs_df.select(
        fingerprint_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
    )
    identical, both_empty, overlapping, unrelated, one_empty = (
        score for (score,) in collect_rows(similarity_df)
    )
    assert (
        (identical, both_empty, one_empty) == (1, 1, 0)
        and 0.55 < overlapping < 0.8
        and unrelated < 0.2
    )


def test_clusters_only_injected_near_duplicates(spark):
    rng = random.Random(1)
    large_cluster_text = prose(rng, 12)
    chained_text = prose(rng, 30)
    short_text = "Too short to edit."
    rows = [(100 + i, mistyped(rng, large_cluster_text, i % 3), 100) for i in range(60)]
    for doc_id, class_id, extra_edits in [(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 4, 0)]:
        rows.append((doc_id, chained_text, class_id))
        chained_text += "x" * (len(chained_text) // CHARS_PER_EDIT + extra_edits)
    rows += [
        (5, short_text, 5),
        (5, short_text, 5),
        (None, short_text, 5),
        (6, short_text + "!", 6),
        (8, None, 7),
        (7, "", 7),
    ]
    rows += [
        (None, "nameless", None),
        *((200 + i, prose(rng), 200 + i) for i in range(20)),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [row[:2] for row in rows]), part_rows=8
    )
    actual_df = clusters_df.select(
        "doc_id", "n_chars", F.length("fingerprint"), "class_id"
    )
    assert_same_rows(
        actual_df,
        [(doc_id, len(text or ""), CELLS, class_id) for doc_id, text, class_id in rows],
    )


def test_edit_distance_threshold_scales_with_text_length(spark):
    rng = random.Random(2)
    long_text = prose(rng, 80)[:10_000]
    short_text = prose(rng, 1)[:60]
    rows = [
        (1, long_text, 1),
        (2, long_text + " Read on.", 1),
        (3, reworded(rng, long_text, 480), 1),
    ]
    rows += [
        (4, reworded(rng, long_text, 1500), 4),
        (5, short_text, 5),
        (6, mistyped(rng, short_text, 2), 5),
        (7, "#" * 9 + short_text, 7),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, [row[:2] for row in rows]))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        [(doc_id, class_id) for doc_id, _, class_id in rows],
    )
