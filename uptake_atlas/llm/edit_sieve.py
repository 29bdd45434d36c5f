"""A vectorised prefilter that prunes text pairs using a lower bound on their edit distance.

Myers's bit-vector algorithm runs on all pairs at once, over a diagonal band stored in 64-bit words. Characters are
mapped to 64 symbols, which can only reduce the distance, so there are no false negatives.

``vp`` and ``vn`` mark the positive and negative vertical deltas, ``hp`` and ``hn`` the horizontal ones, and ``d0`` the
zero diagonal deltas.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np

from uptake_atlas.llm.arrays import to_code_points, lengths_to_offsets

# Below this many pairs, it is faster to verify each one individually.
_MIN_PAIRS = 64
_WORD_BITS = 64
_ZERO = np.uint64(0)
_ONE = np.uint64(1)
_LAST = np.uint64(_WORD_BITS - 1)


def may_be_within_edits(
    texts: Sequence[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return a mask over ``pairs`` of indices into ``texts``, false only where the edit distance exceeds the limit."""
    is_candidate = np.ones(len(pairs), bool)
    if len(pairs) < _MIN_PAIRS:
        return is_candidate
    code_points, offsets = to_code_points(texts)
    symbols = (code_points % _WORD_BITS).astype(np.uint8)
    lengths = np.diff(offsets) - 1
    masks_per_text = [
        _build_match_masks(symbols[start:end]) for start, end in pairwise(offsets)
    ]
    match_masks = np.concatenate(masks_per_text)
    mask_offsets = lengths_to_offsets(list(map(len, masks_per_text)))
    shorter, longer = np.take_along_axis(pairs, np.argsort(lengths[pairs]), axis=1).T
    length_diffs = lengths[longer] - lengths[shorter]
    slack = np.maximum(limits - length_diffs, 0) // 2
    words_above = -(-slack.max() // _WORD_BITS)
    words_below = -(-(length_diffs + slack).max() // _WORD_BITS)

    active = np.arange(len(pairs))
    top_distances = np.zeros(len(pairs), np.int64)
    vn = np.zeros((words_above + 1 + words_below, len(pairs)), np.uint64)
    vp = ~vn
    word_offsets = np.arange(len(vn))[:, None] * _WORD_BITS
    for start in count(0, _WORD_BITS):
        is_active = is_candidate[active] & (
            lengths[shorter[active]] >= start + _WORD_BITS
        )
        active = active[is_active]
        vp = vp.compress(is_active, axis=1)
        vn = vn.compress(is_active, axis=1)
        if len(active) < _MIN_PAIRS:
            return is_candidate
        if top := max(start - words_above * _WORD_BITS, 0):
            top_distances[active] += _column_deltas(
                vp[:1], vn[:1], np.full(len(active), _WORD_BITS)
            )
            vp = np.roll(vp, -1, axis=0)
            vn = np.roll(vn, -1, axis=0)
            vp[-1], vn[-1] = ~_ZERO, _ZERO
        column_offsets = offsets[shorter[active]] + start
        row_offsets = mask_offsets[longer[active]] + top + word_offsets
        for column in range(_WORD_BITS):
            _advance(
                vp,
                vn,
                match_masks.take(
                    row_offsets + symbols.take(column_offsets + column), mode="clip"
                ),
            )
        top_distances[active] += _WORD_BITS
        # This is a lower bound: distances never decrease along the diagonal that ends at the last cell.
        is_candidate[active] = (
            top_distances[active]
            + _column_deltas(vp, vn, start + _WORD_BITS + length_diffs[active] - top)
            <= limits[active]
        )


def _build_match_masks(symbols: np.ndarray) -> np.ndarray:
    """Build a bitmask of where each symbol occurs in each block of 64 positions, ordered by block and then symbol."""
    positions = np.arange(len(symbols))
    masks = np.zeros(-(-len(symbols) // _WORD_BITS) * _WORD_BITS, np.uint64)
    np.add.at(
        masks,
        positions // _WORD_BITS * _WORD_BITS + symbols,
        _ONE << (positions % _WORD_BITS).astype(np.uint64),
    )
    return masks


def _advance(vp: np.ndarray, vn: np.ndarray, matches: np.ndarray) -> None:
    """Advance every pair by one column, in place. The horizontal delta of each word's last row carries to the next."""
    hp_carry, hn_carry = _ONE, _ZERO
    for vp_word, vn_word, match in zip(vp, vn, matches):
        match |= hn_carry
        d0 = (((match & vp_word) + vp_word) ^ vp_word) | match | vn_word
        hp, hn = vn_word | ~(d0 | vp_word), d0 & vp_word
        hp, hp_carry = hp << _ONE | hp_carry, hp >> _LAST
        hn, hn_carry = hn << _ONE | hn_carry, hn >> _LAST
        vp_word[:], vn_word[:] = hn | ~(d0 | hp), hp & d0


def _column_deltas(vp: np.ndarray, vn: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Sum the vertical deltas over the first ``n_rows`` rows of each pair's column."""
    vp_bits, vn_bits = (
        np.unpackbits(bits.T.astype("<u8", "C").view("u1"), 1, bitorder="little")
        for bits in (vp, vn)
    )
    return (
        (vp_bits - vn_bits).view(np.int8)
        * (np.arange(vp_bits.shape[1]) < n_rows[:, None])
    ).sum(axis=1)
