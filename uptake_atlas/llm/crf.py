"""A two-label linear-chain conditional random field (CRF) over a batch of concatenated sequences.

With two labels, each forward-backward message is a scalar: the log-odds of label 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from uptake_atlas.llm.arrays import lengths_to_offsets
from uptake_atlas.llm.fitting import minimise_lbfgs, sigmoid


class _ForwardBackwardMessages(NamedTuple):
    emissions: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """Parameters and inference for a two-label linear-chain CRF.

    ``weights`` has one column each for the features of the previous, current and next position.
    ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given the sequence ``lengths``."""
        messages = self._messages(features, lengths)
        return sigmoid(messages.forward + messages.backward)

    def log_loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._messages(features, lengths)
        non_initial = _non_initial_positions(lengths)
        observed_counts = np.bincount(
            labels[non_initial - 1] * 2 + labels[non_initial], minlength=4
        )
        log_normalisers = np.logaddexp(
            self.transitions[0, 0], forward[non_initial - 1] + self.transitions[1, 0]
        )
        log_partition = (
            log_normalisers.sum()
            + np.logaddexp(0, forward[lengths_to_offsets(lengths)[1:] - 1]).sum()
        )
        loss = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts
        )

        prev_log_odds = forward[non_initial - 1]
        next_log_odds = emissions[non_initial] + backward[non_initial]
        pair_scores = self.transitions.reshape(4, 1) + (
            np.zeros(len(non_initial)),
            next_log_odds,
            prev_log_odds,
            prev_log_odds + next_log_odds,
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        residuals = np.zeros((len(labels), 3))
        residuals[:, 1] = sigmoid(forward + backward) - labels
        residuals[non_initial - 1, 0], residuals[non_initial, 2] = (
            residuals[non_initial, 1],
            residuals[non_initial - 1, 1],
        )
        return loss, np.append(
            features.T @ residuals,
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - observed_counts,
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> _ForwardBackwardMessages:
        prev_scores, emissions, next_scores = self.weights.T @ features.T
        non_initial = _non_initial_positions(lengths)
        emissions[non_initial] += prev_scores[non_initial - 1]
        emissions[non_initial - 1] += next_scores[non_initial]

        # Process all sequences in lockstep. Sorting by descending length keeps the active ones in a prefix.
        longest_first = np.argsort(-lengths)
        first_positions = lengths_to_offsets(lengths)[:-1][longest_first]
        last_positions = lengths_to_offsets(lengths)[1:][longest_first] - 1
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        forward = emissions.copy()
        backward = np.zeros(len(emissions))
        for step, n_active in enumerate(active_counts[1:-1], 1):
            forward_idx = first_positions[:n_active] + step
            backward_idx = last_positions[:n_active] - step
            forward[forward_idx] += _propagate_message(
                forward[forward_idx - 1], self.transitions
            )
            backward[backward_idx] = _propagate_message(
                emissions[backward_idx + 1] + backward[backward_idx + 1],
                self.transitions.T,
            )
        return _ForwardBackwardMessages(emissions, forward, backward)


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood, with L2 regularisation of strength ``penalty``."""

    def build_crf(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            parameters[:-4].reshape(-1, 3), parameters[-4:].reshape(2, 2)
        )

    def regularised_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_crf(parameters).log_loss(features, lengths, labels)
        return (
            loss + penalty * (parameters @ parameters) / 2,
            gradient + penalty * parameters,
        )

    return build_crf(
        minimise_lbfgs(
            regularised_loss, np.zeros(3 * features.shape[1] + 4), tolerance=1e-4
        )
    )


def _non_initial_positions(lengths: np.ndarray) -> np.ndarray:
    """Return all positions except the first of each sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.delete(np.arange(offsets[-1]), offsets[:-1])


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    label_scores = np.logaddexp(transitions[0], log_odds[:, None] + transitions[1])
    return label_scores[:, 1] - label_scores[:, 0]
