"""An inverted index that evaluates batches of threshold queries with block-max WAND.

Implements the algorithm of Ding and Suel ("Faster top-k document retrieval using block-max indexes") with blocks
aligned on entry ids, and with the live-block filtering of Dimopoulos, Nepomnyachiy and Suel. The threshold is
fixed, so all queries in a task can advance their cursors in lockstep.
"""

from __future__ import annotations

import numpy as np

from uptake_atlas.llm.arrays import find_run_starts

BLOCK_ENTRIES = 8

_MAX_INTERVALS = 64
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-4


class BlockMaxIndex:
    """An index of ``(term, entry, impact)`` postings with zero-based ids. An entry's score is the sum of its impacts."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_entries: int = BLOCK_ENTRIES,
    ) -> None:
        self._end = int(entries.max()) + 1
        self._block = block_entries
        term_count = int(terms.max()) + 1
        # End every posting list with a sentinel past the last entry, so that a cursor never overruns its list.
        keys = np.append(
            self._key(terms, entries), self._key(np.arange(term_count), self._end)
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(term_count))[order]
        posting_terms, self._entries = np.divmod(self._keys, self._end + 1)

        block_starts = find_run_starts(
            self._key(posting_terms, self._entries // block_entries)
        )
        self._block_max = np.maximum.reduceat(self._impacts, block_starts).repeat(
            np.diff(block_starts, append=len(keys))
        )
        self._list_max = np.maximum.reduceat(
            self._impacts, find_run_starts(posting_terms)
        )
        self._stretch = (
            -(-self._end // (block_entries * _MAX_INTERVALS)) * block_entries
        )
        self._stretch_max = np.zeros(
            (term_count, -(-self._end // self._stretch)), np.float32
        )
        np.maximum.at(self._stretch_max, (terms, entries // self._stretch), impacts)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return every ``(query, entry, score)`` with a score of at least ``threshold``, which must be positive.

        Queries are given as distinct ``(query, term)`` pairs, sorted by query.
        """
        starts = find_run_starts(queries)
        query_ids = queries[starts]
        term_counts = np.diff(starts, append=len(queries))
        next_live = self._next_live(terms, starts, threshold - _SCORE_TOLERANCE)
        active = np.arange(len(query_ids))
        targets = np.zeros(len(query_ids), np.int64)
        hits = [(query_ids[:0], targets[:0], np.empty(0))]
        while True:
            targets = np.maximum(
                targets,
                next_live[active, np.minimum(targets, self._end) // self._stretch],
            )
            is_active = targets < self._end
            if not is_active.any():
                return tuple(map(np.concatenate, zip(*hits)))
            terms = terms[is_active.repeat(term_counts)]
            active = active[is_active]
            term_counts = term_counts[is_active]
            pivots, scores, targets = self._advance(
                terms, term_counts, targets[is_active], threshold - _SCORE_TOLERANCE
            )
            is_hit = scores >= threshold
            hits.append((query_ids[active[is_hit]], pivots[is_hit], scores[is_hit]))

    def _advance(
        self,
        terms: np.ndarray,
        term_counts: np.ndarray,
        targets: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance each query one step. Return its pivot, the pivot's score (0 if pruned) and its next target entry."""
        query_idx = np.arange(len(term_counts)).repeat(term_counts)
        cursors = self._entries[self._seek(terms, targets[query_idx])]

        # The pivot is the first entry at which the cumulative posting list maxima reach the threshold.
        order = np.argsort(self._key(query_idx, cursors))
        upper_bounds = np.cumsum(self._list_max[terms[order]])
        upper_bounds -= np.append(0, upper_bounds[np.cumsum(term_counts)[:-1] - 1])[
            query_idx
        ]
        pivots = np.full(len(term_counts), self._end)
        np.minimum.at(
            pivots,
            query_idx[upper_bounds >= min_score],
            cursors[order][upper_bounds >= min_score],
        )

        postings = self._seek(terms, pivots[query_idx])
        in_block = (
            self._entries[postings] // self._block == pivots[query_idx] // self._block
        )
        is_candidate = (
            np.bincount(query_idx, self._block_max[postings] * in_block) >= min_score
        )
        is_scored = is_candidate[query_idx] & (
            self._entries[postings] == pivots[query_idx]
        )
        scores = np.bincount(
            query_idx[is_scored], self._impacts[postings[is_scored]], len(term_counts)
        )
        return (
            pivots,
            scores,
            np.where(
                is_candidate, pivots + 1, (pivots // self._block + 1) * self._block
            ),
        )

    def _next_live(
        self, terms: np.ndarray, starts: np.ndarray, min_score: float
    ) -> np.ndarray:
        """For each query and block interval, return the start of the next interval that can reach ``min_score``."""
        upper_bounds = np.add.reduceat(self._stretch_max.take(terms, axis=0), starts)
        live_starts = np.where(
            upper_bounds >= min_score,
            np.arange(upper_bounds.shape[1]) * self._stretch,
            self._end,
        )
        live_starts = np.column_stack((live_starts, np.full(len(starts), self._end)))
        return np.minimum.accumulate(live_starts[:, ::-1], axis=1)[:, ::-1]

    def _seek(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, self._key(terms, entries))

    def _key(self, major: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return major * (self._end + 1) + entries
