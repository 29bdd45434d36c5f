from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import documents, labels, prose
from uptake_atlas.llm.fitting import fit_platt_scaling, sigmoid
from uptake_atlas.llm.kneser_ney import (
    DISCOUNT,
    ALPHABET_SIZE,
    KneserNey,
    character_ngrams,
)
from uptake_atlas.llm.toxicity import fit_toxicity, score_toxicity


def reference_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability by its definition, from counts keyed by byte string."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - DISCOUNT, 0)
        + DISCOUNT * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def make_toxic_text(rng, suffixes):
    # The "toxic" terms are synthetic words with a common stem.
    words = prose(rng).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "grozzwyx" + rng.choice(suffixes))
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng) if doc_id % 6 else make_toxic_text(rng, ["", "es"]))
        for doc_id in range(240)
    ]
    label_rows = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(240)]
    dirty_labels = [(None, 1), (1, None), (2, 7), (3, 1), (6, 1), (999, 1), (300, 0)]
    return documents(spark, [*rows, rows[0], (300, None), (None, "x")]), labels(
        spark, label_rows + dirty_labels
    )


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    rng = random.Random(1)
    class_counts = [
        Counter(character_ngrams([prose(rng, num_lines)], 3)[0].tolist())
        for num_lines in (3, 1)
    ]
    ngrams = np.array(sorted(class_counts[0] | class_counts[1]))
    model = KneserNey(
        ngrams,
        np.array([[counts[ngram] for counts in class_counts] for ngram in ngrams]),
        3,
    )
    test_ngrams, _ = character_ngrams([prose(rng, 1) + " quiz 42"], 3)
    counts_by_bytes = [
        Counter({ngram.to_bytes(3): count for ngram, count in counts.items()})
        for counts in class_counts
    ]
    expected = [
        [reference_probability(counts, ngram.to_bytes(3)) for counts in counts_by_bytes]
        for ngram in test_ngrams.tolist()
    ]
    assert np.exp(model.log_probabilities(test_ngrams)) == pytest.approx(
        np.array(expected), rel=1e-4
    )
    for context in test_ngrams[::10] >> 8:
        totals = np.exp(
            model.log_probabilities(context << 8 | np.arange(ALPHABET_SIZE))
        ).sum(axis=0)
        assert totals == pytest.approx(1, rel=1e-4)


def test_ngrams_ignore_case_punctuation_and_neighbouring_texts():
    ngrams, offsets = character_ngrams(["first", "", "?!", " Ab,  7!"], 4)
    assert np.diff(offsets).tolist() == [6, 0, 0, 5]
    assert np.array_equal(ngrams[6:], character_ngrams(["ab 0"], 4)[0])


def test_flags_unseen_forms_of_toxic_terms_but_not_clean_or_edge_case_rows(
    spark, training
):
    rng = random.Random(2)
    toxic = [(doc_id, make_toxic_text(rng, ["ish", "ing"])) for doc_id in range(30)]
    clean = [(doc_id, prose(rng)) for doc_id in range(30, 90)]
    clean += [
        clean[0],
        (None, prose(rng)),
        (91, None),
        (92, ""),
        (93, "?!"),
        (94, prose(rng, 8000)),
    ]
    scores = score_toxicity(documents(spark, toxic + clean), fit_toxicity(*training))
    expected = [(doc_id, 1, True) for doc_id, _ in toxic] + [
        (doc_id, 0, True) for doc_id, _ in clean
    ]
    assert_same_rows(
        scores.selectExpr("doc_id", "predicted", "score BETWEEN 0 AND 1"), expected
    )


def test_small_model_size_limit_does_not_drop_training_examples(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs, labels(spark, [(1, 1)]), max_model_grams=3)
    # The size limit drops no examples, so the single positive example shifts every score from 0.5 to about 2/3.
    prior = float(sigmoid(fit_platt_scaling(np.zeros(1), np.ones(1))[1]))
    assert prior == pytest.approx(2 / 3, abs=1e-4)
    assert_same_rows(
        score_toxicity(docs, model).select("doc_id", "score", "predicted"),
        [(1, prior, 0), (2, prior, 0)],
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs, labels(spark, [(1, 7)]))
    assert_same_rows(
        score_toxicity(docs, model).select("doc_id", "score", "predicted"),
        [(1, 0.5, 0), (2, 0.5, 0)],
    )


def test_sharded_model_scores_match_unsharded_model(training):
    unsharded = fit_toxicity(*training)
    sharded = fit_toxicity(
        *training, max_model_grams=unsharded.languages.counts.count() - 1
    )
    assert (unsharded.languages.shards, sharded.languages.shards) == (1, 3)
    assert_same_rows(
        score_toxicity(training[0], sharded),
        collect_rows(score_toxicity(training[0], unsharded)),
    )


def test_ngram_counts_include_every_document_in_a_large_training_set(spark):
    # Each synthetic text is the ID's digits mapped to letters, followed by a single "z".
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "translate(id, '0123456789', 'abcdefghij') || 'z' AS text"
    )
    counts = fit_toxicity(
        docs, docs.selectExpr("doc_id", "0 AS label"), order=1
    ).languages.counts
    assert_same_rows(
        counts.filter(f"gram = {character_ngrams(['z'], 1)[0][0]}").select("ordinary"),
        [(120_000.0,)],
    )
