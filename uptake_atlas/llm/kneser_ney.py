"""Character-level interpolated Kneser-Ney language models, one per class, sharing a single n-gram table.

Each n-gram is packed into an integer, one byte per character, with the last character in the lowest byte. Using
characters rather than words lets a model recognise inflections and compounds of an expression seen in only one form.

A large model is sharded by the two characters preceding each n-gram's last character. Backoff drops the first
character, so lookups stay within one shard down to trigrams. The unigram and bigram levels are small and are
replicated to every shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column

from uptake_atlas.llm.arrays import (
    to_code_points,
    concat_ranges,
    find_run_starts,
    translate,
)

DISCOUNT = 0.75
ALPHABET_SIZE = 256
SHARED_ORDER = 2

_GAP, _DIGIT = 0, 1


class _NgramLevel(NamedTuple):
    grams: pd.Index
    log_probabilities: np.ndarray
    contexts: pd.Index
    log_backoffs: np.ndarray


class Shard(NamedTuple):
    """A shard's index out of ``count`` shards, plus the full model's sorted bigrams and their continuation counts."""

    number: int
    count: int
    pairs: np.ndarray
    continuations: np.ndarray


class KneserNey:
    """Per-class models estimated from sorted n-grams of length ``order`` and their ``counts`` (one column per class).

    With ``shard`` set, the model receives only that shard's n-grams and scores them exactly as the full model would.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        shard: Shard | None = None,
    ) -> None:
        self.order = order
        self._classes = counts.shape[1]
        self._levels = []
        self._shard = shard
        if len(grams):
            self._estimate(grams, counts.astype(np.float32), order)
        elif shard:
            self._estimate(
                shard.pairs, shard.continuations.astype(np.float32), SHARED_ORDER
            )

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the per-class log-probability of each n-gram's last character, or 0 for n-grams in other shards."""
        length = len(self._levels)
        if not self._shard:
            return self._look_up(grams, length)
        log_probs = np.zeros((len(grams), self._classes), np.float32)
        shard_rows = np.flatnonzero(
            assign_shards(grams, self._shard.count) == self._shard.number
        )
        log_probs[shard_rows] = self._look_up(
            _suffix(grams[shard_rows], length), length
        )
        return log_probs

    def mean_log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's mean log-likelihood per character for each class, or 0 if it has no letters or digits.

        Summing the results across all shards gives the full model's result.
        """
        grams, offsets = character_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        means = np.zeros((len(texts), self._classes))
        sums = np.add.reduceat(
            self.log_probabilities(grams), offsets[:-1][lengths > 0], dtype=np.float64
        )
        means[lengths > 0] = sums / lengths[lengths > 0, None]
        return means

    def _estimate(
        self, grams: np.ndarray, counts: np.ndarray, length: int
    ) -> np.ndarray:
        """Build the levels up to ``length``. Lower orders use continuation counts (distinct preceding characters)."""
        lower_order_probs = np.float32(1 / ALPHABET_SIZE)
        if length > 1:
            suffixes, suffix_indices = np.unique(
                _suffix(grams, length - 1), return_inverse=True
            )
            continuations = np.column_stack(
                [np.bincount(suffix_indices, is_seen) for is_seen in (counts > 0).T]
            )
            if self._shard and length - 1 == SHARED_ORDER:
                suffix_indices = np.searchsorted(self._shard.pairs, suffixes)[
                    suffix_indices
                ]
                suffixes = self._shard.pairs
                continuations = self._shard.continuations
            lower_order_probs = self._estimate(
                suffixes, continuations.astype(np.float32), length - 1
            )[suffix_indices]
        starts = find_run_starts(grams >> 8)
        run_lengths = np.diff(starts, append=len(grams))
        discounts = np.minimum(counts, DISCOUNT)
        totals = np.add.reduceat(counts, starts)
        is_unseen = totals == 0
        totals[is_unseen] = 1
        backoffs = np.where(
            is_unseen, np.float32(1), np.add.reduceat(discounts, starts) / totals
        )
        probabilities = (counts - discounts) / totals.repeat(
            run_lengths, 0
        ) + backoffs.repeat(run_lengths, 0) * lower_order_probs
        contexts = pd.Index(grams[starts] >> 8)
        self._levels.append(
            _NgramLevel(
                pd.Index(grams), np.log(probabilities), contexts, np.log(backoffs)
            )
        )
        return probabilities

    def _look_up(self, grams: np.ndarray, length: int) -> np.ndarray:
        if not length or not len(grams):
            return np.full(
                (len(grams), self._classes), -np.log(ALPHABET_SIZE), np.float32
            )
        level = self._levels[length - 1]
        rows = level.grams.get_indexer(grams)
        log_probs = level.log_probabilities.take(rows, axis=0)
        unseen = np.flatnonzero(rows < 0)
        context_rows = level.contexts.get_indexer(grams[unseen] >> 8)
        log_backoffs = np.where(
            context_rows[:, None] < 0, 0, level.log_backoffs[context_rows]
        )
        log_probs[unseen] = log_backoffs + self._look_up(
            _suffix(grams[unseen], length - 1), length - 1
        )
        return log_probs


def assign_shards(grams: np.ndarray | Column, n_shards: int) -> np.ndarray | Column:
    """Assign each n-gram to a shard by hashing the two characters preceding its last character."""
    return (
        (grams % ALPHABET_SIZE ** (SHARED_ORDER + 1) - grams % ALPHABET_SIZE)
        * 40_503
        % 65_537
        % n_shards
    )


def character_ngrams(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and each text's offset into that array.

    Letters are lower-cased, all digits map to one symbol, and runs of other characters collapse to one separator.
    """
    code_points, text_offsets = to_code_points(texts)
    symbols = translate(code_points, _encode_character, np.uint8)
    retained_indices = np.flatnonzero((symbols != _GAP) | (np.roll(symbols, 1) != _GAP))
    padded = np.concatenate((np.zeros(8, np.uint8), symbols[retained_indices]))
    grams = _suffix(
        np.ndarray(len(retained_indices), ">i8", padded, offset=1, strides=1).astype(
            np.int64
        ),
        order,
    )
    offsets = np.searchsorted(retained_indices, text_offsets)
    # Mask each text's leading n-grams so they do not include characters from the previous text.
    n_leading = np.minimum(np.diff(offsets), order - 1)
    grams[concat_ranges(offsets[:-1], n_leading)] &= (
        1 << 8 * concat_ranges(1, n_leading)
    ) - 1
    return grams, offsets


def _suffix(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1)


def _encode_character(character: str) -> int:
    if character.isalpha():
        return 2 + ord(character.lower()[0]) % (ALPHABET_SIZE - 2)
    return _DIGIT if character.isdigit() else _GAP
