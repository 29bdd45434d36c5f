"""Utilities for fitting small classifiers on labelled documents or a bounded sample of them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake_atlas.llm.corpus import text_or_empty
from uptake_atlas.operators.joins import bloom_prefilter
from uptake_atlas.workspace import materialise

_LBFGS_HISTORY_SIZE = 10


def sample_by_lowest_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest values of the 64-bit hash ``hash_col``.

    A plain sort and limit would send ``max_rows`` rows from every partition to a single task, so rows are first
    filtered to the hashes low enough to plausibly be selected.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1)
    return (
        df.filter(hash_col <= int(fraction * 2**64) - 2**63 - 1)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct ``(label, text)`` pairs of all labelled documents.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1, and ids with both labels, are ignored.
    """
    valid_labels = materialise(_drop_conflicting_labels(labels))
    texts = bloom_prefilter(_select_id_and_text(docs), valid_labels, "doc_id")
    return materialise(
        texts.join(valid_labels, "doc_id").select("label", "text").distinct()
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Like :func:`get_labelled_texts`, but for at most ``max_labelled`` documents, sampled by a hash of their ids."""
    texts = _select_id_and_text(docs)
    matched_labels = _drop_conflicting_labels(labels).join(texts, "doc_id", "left_semi")
    sampled_labels = materialise(
        sample_by_lowest_hash(matched_labels, F.xxhash64("doc_id"), max_labelled)
    )
    return materialise(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("label", "text")
        .distinct()
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds. Platt's smoothed targets keep both finite."""
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    scale = float(np.abs(margins).sum() / max(len(margins), 1)) or 1.0
    features = np.column_stack((margins / scale, np.ones(len(margins))))

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum(), (
            sigmoid(log_odds) - targets
        ) @ features

    slope, intercept = minimise_lbfgs(loss_and_gradient, np.zeros(2))
    return float(slope / scale), float(intercept)


def fit_platt_scaling_distributed(scored_df: DataFrame) -> tuple[float, float]:
    """Run :func:`fit_platt_scaling` on a materialised table of ``margin`` and ``label``, collecting only aggregates."""
    is_positive = F.col("label") == 1
    n_rows, n_positives, scale = scored_df.agg(
        F.count("*"), F.count_if(is_positive), F.avg(F.abs("margin"))
    ).first()
    if not n_rows:
        return 0.0, 0.0
    scale = scale or 1.0
    target = F.when(is_positive, (n_positives + 1) / (n_positives + 2)).otherwise(
        1 / (n_rows - n_positives + 2)
    )
    scaled_margin = F.col("margin") / scale

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = scaled_margin * float(weights[0]) + float(weights[1])
        row_loss = (
            F.greatest(log_odds, F.lit(0.0))
            + F.log1p(F.exp(-F.abs(log_odds)))
            - target * log_odds
        )
        error = 1 / (1 + F.exp(-log_odds)) - target
        total_loss, *gradient = scored_df.agg(
            F.sum(row_loss), F.sum(error * scaled_margin), F.sum(error)
        ).first()
        return total_loss, np.array(gradient)

    slope, intercept = minimise_lbfgs(loss_and_gradient, np.zeros(2))
    return float(slope / scale), float(intercept)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting at ``x0``. ``objective`` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while np.abs(gradient).max() > tolerance:
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        if value - trial[0] <= tolerance * abs(value):
            return x + step
        history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.selectExpr(
        "cast(doc_id AS long) AS doc_id", "cast(label AS int) AS label"
    ).filter("label IN (0, 1)")
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction
