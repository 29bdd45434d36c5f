from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import WORDS, documents, labels, prose
from uptake_atlas.llm.crf import LinearChainCRF
from uptake_atlas.llm.line_features import extract_line_features
from uptake_atlas.llm.quality import (
    fit_quality,
    label_lines,
    score_quality,
    drop_low_quality,
)

LENGTHS = np.array([3, 1, 5, 2])


def junk(rng, lines=4):
    # Synthetic low-quality text: all caps, a navigation menu, or a single repeated word.
    format_line = rng.choice(
        [
            lambda words: "!! ".join(words).upper(),
            " | ".join,
            lambda words: f"{words[0]} " * 20,
        ]
    )
    return "\n".join(format_line(rng.choices(WORDS, k=20)) for _ in range(lines))


def make_crf(parameters):
    return LinearChainCRF(parameters[:6].reshape(2, 3), parameters[6:].reshape(2, 2))


def labelling_probabilities(crf, features):
    def score_path(path):
        padded = np.pad(features, ((1, 1), (0, 0)))
        emission_score = sum(
            (padded[i : i + 3].T * crf.weights).sum()
            for i, label in enumerate(path)
            if label
        )
        return np.exp(
            emission_score
            + sum(crf.transitions[transition] for transition in pairwise(path))
        )

    scores = {path: score_path(path) for path in product((0, 1), repeat=len(features))}
    return {path: score / sum(scores.values()) for path, score in scores.items()}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(rng, rng.randint(1, 6)))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(200)]
    return fit_quality(
        documents(spark, [*rows, rows[0], (None, "x")]),
        labels(spark, [*label_rows, (1, None), (None, 0)]),
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=10)
    features = rng.normal(size=(11, 2))
    y_true = rng.integers(0, 2, 11)
    crf = make_crf(parameters)
    boundaries = np.cumsum(LENGTHS)[:-1]
    path_probs = [
        labelling_probabilities(crf, sequence)
        for sequence in np.split(features, boundaries)
    ]
    expected = np.concatenate(
        [
            sum(np.array(path) * prob for path, prob in probs.items())
            for probs in path_probs
        ]
    )
    assert crf.marginals(features, LENGTHS) == pytest.approx(expected)

    loss, gradient = crf.log_loss(features, LENGTHS, y_true)
    assert loss == pytest.approx(
        -sum(
            np.log(probs[tuple(path)])
            for probs, path in zip(path_probs, np.split(y_true, boundaries))
        )
    )
    perturbed_losses = [
        make_crf(parameters + 1e-6 * unit).log_loss(features, LENGTHS, y_true)[0]
        for unit in np.eye(10)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_line_features_are_independent_of_batching():
    texts = ["a b c a b c", "a b c", "", "c c\n\nC!", "a b c", " "]
    unbatched = [extract_line_features([text]) for text in texts]
    batched = extract_line_features(texts)
    expected = np.vstack(
        [lines.features[lines.visible_chars > 0] for lines in unbatched]
    )
    assert np.array_equal(batched.features[batched.visible_chars > 0], expected)


def test_mixed_document_score_is_the_fraction_of_good_text(spark, model):
    rng = random.Random(2)
    docs = documents(
        spark, [(1, f"{prose(rng, 3)}\n\n{prose(rng, 3)}\n{junk(rng, 4)}")]
    )
    lines = sorted(collect_rows(label_lines(docs, model)))
    assert [is_good for *_, is_good in lines] == [True] * 7 + [False] * 4
    weighted_mean = sum(chars * p_good for _, _, chars, p_good, _ in lines) / sum(
        chars for _, _, chars, _, _ in lines
    )
    assert collect_rows(score_quality(docs, model)) == [
        (1, pytest.approx(weighted_mean, abs=1e-3), 1, 11, 4)
    ]


def test_drops_unseen_low_quality_text_and_keeps_prose_and_edge_case_rows(spark, model):
    rng = random.Random(3)
    good_rows = [(doc_id, prose(rng)) for doc_id in range(40)]
    good_rows += [
        good_rows[0],
        (None, prose(rng)),
        (41, None),
        (42, ""),
        (43, prose(rng, 8000)),
    ]
    bad_rows = [
        (50, f"{prose(rng, 20)}\n{junk(rng, 3000)}"),
        *((doc_id, junk(rng)) for doc_id in range(51, 80)),
    ]
    docs = documents(spark, good_rows + bad_rows)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), good_rows)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "Some words.\nMore."), (2, None)])
    scores = score_quality(docs, fit_quality(docs, labels(spark, [])))
    assert_same_rows(
        scores.select("doc_id", "score", "predicted"), [(1, 0.5, 1), (2, 0.5, 1)]
    )
