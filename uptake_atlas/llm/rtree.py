"""An R-tree over count vectors, used to generate candidates for set similarity search.

Each set's elements are hashed into buckets, and the bucket counts form its point. The overlap of two sets is at most
the sum of their element-wise minima, and a bounding box's upper corner bounds that sum for all points inside it
(Zhang, Wu, Wang and Xing, "A transformation-based framework for KNN set similarity search").
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from uptake_atlas.llm.arrays import concat_ranges

FANOUT = 8


class CountTree:
    """A packed R-tree: the children of box ``i`` are the ``FANOUT`` boxes or points starting at ``i * FANOUT``."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self._order = _packing_order(points, np.arange(len(points)))
        upper_corners = points[self._order]
        min_sizes = sizes[self._order]
        max_sizes = sizes[self._order]
        self._levels = [(upper_corners, min_sizes, max_sizes)]
        while len(upper_corners) > 1:
            child_starts = np.arange(0, len(upper_corners), FANOUT)
            upper_corners = np.maximum.reduceat(upper_corners, child_starts)
            max_sizes = np.maximum.reduceat(max_sizes, child_starts)
            min_sizes = np.minimum.reduceat(min_sizes, child_starts)
            self._levels.append((upper_corners, min_sizes, max_sizes))

    def search(
        self, points: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, indexed point) pairs whose Jaccard similarity upper bound reaches ``threshold``.

        Counts may have been clipped, so any amount clipped from a query is conservatively counted as overlap.
        """
        clipped_counts = sizes - points.sum(axis=1, dtype=np.int64)
        queries = np.arange(len(points))
        boxes = np.zeros(len(points), np.int64)
        for depth, (upper_corners, min_sizes, max_sizes) in enumerate(
            reversed(self._levels)
        ):
            if depth:
                child_counts = np.minimum(FANOUT, len(upper_corners) - boxes * FANOUT)
                queries = np.repeat(queries, child_counts)
                boxes = concat_ranges(boxes * FANOUT, child_counts)
            max_overlap = (
                np.minimum(points[queries], upper_corners[boxes]).sum(
                    axis=1, dtype=np.int64
                )
                + clipped_counts[queries]
            )
            is_candidate = is_similar(
                np.minimum(max_overlap, max_sizes[boxes]),
                sizes[queries],
                min_sizes[boxes],
                threshold,
            )
            queries = queries[is_candidate]
            boxes = boxes[is_candidate]
        return queries, self._order[boxes]


def is_similar(
    overlap: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether sets with these sizes and overlap reach the Jaccard ``threshold``, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (left_sizes + right_sizes - overlap) * threshold.numerator
    )


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``indices`` in leaf order: recursively sort by the highest-variance axis and split into full subtrees."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    return np.concatenate(
        [
            _packing_order(points, indices[start : start + subtree_size])
            for start in range(0, len(indices), subtree_size)
        ]
    )
