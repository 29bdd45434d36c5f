"""Document quality scoring, based on the fraction of a text that is in good lines.

A conditional random field (CRF) labels each line good or bad from its own and its neighbours' features. Labels exist
only at document level, so each training line inherits its document's label. Documents are concatenated in pairs so
that the CRF sees transitions between good and bad text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.arrays import to_list_array, owners, concat_ranges
from uptake_atlas.llm.corpus import Columns, map_texts, text_or_empty, text_udf
from uptake_atlas.llm.crf import LinearChainCRF, fit_crf
from uptake_atlas.llm.fitting import sample_labelled_texts
from uptake_atlas.llm.line_features import (
    NUM_FEATURES,
    LineFeatures,
    extract_line_features,
)

MAX_LABELLED_DOCS = 10_000
MAX_LABELLED_LINES = 200_000
THRESHOLD = 0.3

# Floor the scale so that a near-constant feature in the training sample cannot amplify small differences at inference.
_MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF (``field``) with the mean (``centre``) and scale (``spread``) used to standardise its features."""

    field: LinearChainCRF
    centre: np.ndarray
    spread: np.ndarray

    def line_marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        return self.field.marginals(
            _build_design_matrix(lines, self.centre, self.spread), lines.per_text
        )

    def assess(self, texts: list[str]) -> Columns:
        """Compute ``score``, ``n_lines`` and ``n_bad_lines`` for each text."""
        lines = extract_line_features(texts)
        good_probs = self.line_marginals(lines)
        line_to_text = owners(lines.per_text)
        weights = np.maximum(lines.visible_chars, 1)
        return {
            "score": np.bincount(line_to_text, good_probs * weights)
            / np.bincount(line_to_text, weights),
            "n_lines": lines.per_text,
            "n_bad_lines": np.bincount(
                line_to_text[good_probs < 0.5], minlength=len(texts)
            ),
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_docs: int = MAX_LABELLED_DOCS,
    max_labelled_lines: int = MAX_LABELLED_LINES,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id``, ``label``), where label 1 means good.

    The training sample has at most ``max_labelled_docs`` documents and ``max_labelled_lines`` lines. Without usable
    labels, every score is 0.5.
    """

    def featurise(texts: list[str]) -> Columns:
        lines = extract_line_features(texts)
        features = to_list_array(
            lines.features.ravel(), np.full(len(lines.features), NUM_FEATURES)
        )
        return {**_line_index_columns(lines), "features": features}

    sample = sample_labelled_texts(docs, labels, max_labelled_docs).withColumn(
        "draw", F.xxhash64("label", "text")
    )
    featurised = map_texts(
        sample, featurise, "line_no long, visible_chars long, features array<float>"
    )
    table = featurised.orderBy("draw", "line_no").limit(max_labelled_lines).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    pair_starts = np.flatnonzero(table["line_no"].to_numpy() == 0)[::2]
    lines = LineFeatures(
        np.diff(pair_starts, append=len(table)),
        table["visible_chars"].to_numpy(),
        features,
    )

    non_blank_features = (
        features[lines.visible_chars > 0]
        if lines.visible_chars.any()
        else np.zeros((1, NUM_FEATURES))
    )
    mean = non_blank_features.mean(axis=0, dtype=np.float64)
    scale = np.maximum(non_blank_features.std(axis=0), _MIN_FEATURE_SCALE)
    crf = fit_crf(
        _build_design_matrix(lines, mean, scale),
        lines.per_text,
        table["label"].to_numpy(),
    )
    return QualityModel(crf, mean, scale)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` from 0 to 1, ``predicted``, ``n_lines`` and ``n_bad_lines`` for each row.

    The score is the mean probability that a line is good, weighted by visible character count. A blank line has its
    features zeroed, so its probability depends on its neighbours. A null or empty text counts as one blank line.

    Null and duplicate ids pass through unchanged. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    scored = map_texts(
        texts, model.assess, "score double, n_lines long, n_bad_lines long"
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "score", predicted, "n_lines", "n_bad_lines")


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no``, ``visible_chars``, ``probability`` and ``is_good`` for each line."""

    def predict_lines(texts: list[str]) -> Columns:
        lines = extract_line_features(texts)
        return {
            **_line_index_columns(lines),
            "probability": model.line_marginals(lines),
        }

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled = map_texts(
        texts, predict_lines, "line_no long, visible_chars long, probability double"
    )
    return labelled.withColumn("is_good", F.col("probability") >= 0.5)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score at least ``threshold``. Does not trigger a shuffle."""
    return docs.filter(
        text_udf(lambda texts: model.assess(texts)["score"], "double")(text_or_empty())
        >= threshold
    )


def _line_index_columns(lines: LineFeatures) -> Columns:
    return {
        "row": owners(lines.per_text),
        "line_no": concat_ranges(0, lines.per_text),
        "visible_chars": lines.visible_chars,
    }


def _build_design_matrix(
    lines: LineFeatures, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    standardised = (lines.features - mean) / scale * (lines.visible_chars > 0)[:, None]
    return np.column_stack((np.ones(len(standardised)), standardised))
