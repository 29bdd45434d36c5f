"""A randomised embedding of edit distance into Hamming distance, sampled down to a fixed-size fingerprint.

At each step, a random walk emits the current character and then stays or advances, according to a random bit for that
step and character (Chakraborty, Goldenberg and Koucký, "Streaming algorithms for embedding and computing edit
distance"). All texts use the same random bits, so two walks misaligned by an edit soon realign. Each fingerprint cell
samples one step of a walk. The steps are chosen by reservoir sampling, also with shared randomness, so they cover the
whole text at any length, and the fraction of matching cells approximates the fraction of matching steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate, count

import numpy as np

from uptake_atlas.llm.arrays import to_code_points, mix64

WALKS = 6
CELLS_PER_WALK = 32
CELLS = WALKS * CELLS_PER_WALK

_END_SYMBOL = 255
_RANDOM_TABLE_STEPS = 4096
_MOST_DRAWS, _MOST_STEPS = 64, 1 << 33
_STEPS_PER_SWEEP = 64
# With this few texts left, finishing each walk separately is faster than vectorised stepping. The result is the same.
_STRAGGLER_THRESHOLD = 8
_MIN_COLUMNS = 16


class EditEmbedding:
    """The shared random tables for one ``seed``. Fingerprints are comparable only if computed with the same seed."""

    def __init__(self, seed: int = 0) -> None:
        stream_seeds = iter(mix64(np.arange(4) + 4 * seed))

        def random_uint64(*shape: int) -> np.ndarray:
            return mix64(
                np.arange(np.prod(shape), dtype=np.uint64) + next(stream_seeds)
            ).reshape(shape)

        # Bit w of each byte decides whether walk w advances. Walks never advance past the end of the text.
        self._coins = random_uint64(_RANDOM_TABLE_STEPS, 256).astype(np.uint8)
        self._coins[:, _END_SYMBOL] = 0
        # A reservoir sample taken at step s is next replaced at step (s + 1) / u, with u uniform between 0 and 1.
        sample_steps = [np.zeros(CELLS)]
        for uniform in random_uint64(_MOST_DRAWS, CELLS) / 2.0**64:
            sample_steps.append(
                np.minimum(np.floor((sample_steps[-1] + 1) / uniform), _MOST_STEPS)
            )
        self._draws = np.column_stack(sample_steps).astype(np.int64)
        self._cells_at = defaultdict(list)
        for (cell, _), step in np.ndenumerate(self._draws):
            self._cells_at[int(step)].append(cell)

    def fingerprints(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of ``CELLS`` bytes per text, all zeros for an empty text. Walks advance in lockstep."""
        symbols, starts = _encode_symbols(texts)
        fingerprints = np.zeros((len(texts), CELLS), np.uint8)
        rows = np.arange(len(texts))
        positions = starts.repeat(WALKS)
        walk_ids = np.tile(np.arange(WALKS, dtype=np.uint8), len(texts))
        for step in count():
            if step % _STEPS_PER_SWEEP == 0:
                is_active = (
                    (symbols.take(positions) != _END_SYMBOL)
                    .reshape(-1, WALKS)
                    .any(axis=1)
                )
                rows = rows[is_active]
                positions = positions[is_active.repeat(WALKS)]
                walk_ids = walk_ids[: len(positions)]
                if len(rows) <= _STRAGGLER_THRESHOLD:
                    for row, walk_id, position in zip(
                        rows.repeat(WALKS), walk_ids, positions
                    ):
                        self._finish(
                            fingerprints[row],
                            walk_id,
                            step,
                            symbols[position : starts[row] + len(texts[row])],
                        )
                    return fingerprints
            current_symbols = symbols.take(positions)
            if step in self._cells_at:
                cells = np.array(self._cells_at[step])
                sampled = current_symbols.reshape(-1, WALKS)[:, cells // CELLS_PER_WALK]
                cell_idx = np.ix_(rows, cells)
                fingerprints[cell_idx] = np.where(
                    sampled == _END_SYMBOL,
                    fingerprints[cell_idx],
                    _cell_value(sampled, step),
                )
            positions += (
                self._coins[step % _RANDOM_TABLE_STEPS].take(current_symbols)
                >> walk_ids
                & 1
            )

    def _finish(
        self, cells: np.ndarray, walk_id: int, step: int, remaining: np.ndarray
    ) -> None:
        """Run one walk from ``step`` over the ``remaining`` symbols, one at a time, updating ``cells`` in place."""
        dwell_times = self._stays[walk_id]
        arrival_steps = accumulate(
            remaining.tobytes(),
            lambda acc, symbol: acc + dwell_times[acc % _RANDOM_TABLE_STEPS][symbol],
            initial=step,
        )
        arrival_steps = np.fromiter(arrival_steps, np.int64, len(remaining) + 1)
        cell_idx = np.arange(CELLS_PER_WALK) + int(walk_id) * CELLS_PER_WALK
        last_steps = np.where(
            self._draws[cell_idx] < arrival_steps[-1], self._draws[cell_idx], -1
        ).max(axis=1)
        cell_idx = cell_idx[last_steps >= step]
        last_steps = last_steps[last_steps >= step]
        cells[cell_idx] = _cell_value(
            remaining[np.searchsorted(arrival_steps, last_steps, side="right") - 1],
            last_steps,
        )

    @cached_property
    def _stays(self) -> list[list[bytes]]:
        """Lookup table of the number of steps spent on a symbol, indexed by walk, arrival step and symbol."""
        dwell_times = np.ones((WALKS, _RANDOM_TABLE_STEPS, 256), np.uint8)
        stay_bits = ~self._coins >> np.arange(WALKS, dtype=np.uint8)[:, None, None] & 1
        stay_bits[..., _END_SYMBOL] = 0
        still_waiting = stay_bits.copy()
        while still_waiting.any():
            dwell_times += still_waiting
            still_waiting = stay_bits & np.roll(still_waiting, -1, axis=1)
        return [list(map(bytes, rows)) for rows in dwell_times]


def is_within_edits(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``.

    Uses Myers's bit-vector algorithm: ``vp`` and ``vn`` mark the positive and negative vertical deltas in a column of
    the distance matrix, ``hp`` the positive horizontal deltas and ``d0`` the zero diagonal deltas. Only the band of
    rows from ``top`` to ``bottom``, which an alignment within the limit can cross, is stored. ``top_distance`` is the
    distance at ``top``. The band slides down after each stride of columns.
    """
    shorter, longer = sorted((left, right), key=len)
    length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return False
    # Strip the common prefix and suffix, which do not affect the distance.
    for _ in range(2):
        prefix_length = _common_prefix_length(shorter, longer)
        shorter = shorter[prefix_length:][::-1]
        longer = longer[prefix_length:][::-1]

    slack = (max_edits - length_diff) // 2
    stride = _MIN_COLUMNS + max_edits // 2
    top = bottom = top_distance = vp = vn = 0
    match_masks = {}
    for start in range(0, len(shorter), stride):
        end, shift = min(start + stride, len(shorter)), max(start - slack, 0) - top
        top_distance += _column_delta(vp, vn, shift) + end - start
        top = top + shift
        vp = vp >> shift
        vn = vn >> shift
        match_masks = defaultdict(
            int,
            {
                char: shifted
                for char, bits in match_masks.items()
                if (shifted := bits >> shift)
            },
        )
        new_chars = longer[bottom : end + length_diff + slack]
        for row, char in enumerate(new_chars, bottom - top):
            match_masks[char] |= 1 << row
        vp |= ((1 << len(new_chars)) - 1) << (bottom - top)
        bottom += len(new_chars)
        band_mask = (1 << (bottom - top)) - 1
        for char in shorter[start:end]:
            matches = match_masks[char]
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = (vn | ((d0 | vp) ^ band_mask)) << 1 | 1
            vp = ((d0 & vp) << 1 | ((d0 | hp) ^ band_mask)) & band_mask
            vn = hp & d0 & band_mask
        # Exit early: distances never decrease along the diagonal that ends at the last cell.
        if top_distance + _column_delta(vp, vn, end + length_diff - top) > max_edits:
            return False
    return True


def _column_delta(vp: int, vn: int, n_rows: int) -> int:
    """Sum the vertical deltas over the first ``n_rows`` rows of a column."""
    mask = (1 << n_rows) - 1
    return (vp & mask).bit_count() - (vn & mask).bit_count()


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of ``left`` and ``right``."""
    position, stride = 0, 1
    while stride and position < len(left):
        chunk = left[position : position + stride]
        if right.startswith(chunk, position):
            position = position + len(chunk)
            stride = stride * 2
        else:
            stride //= 2
    return position


def _cell_value(symbols: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    """Mix each symbol with its step, so that it does not match the same symbol sampled at another step."""
    return (symbols.astype(np.int64) + steps) % 255 + 1


def _encode_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte per character, with an end marker after each text, and the start offset of each text."""
    code_points, offsets = to_code_points(texts)
    symbols = np.remainder(
        code_points,
        _END_SYMBOL,
        out=np.empty(len(code_points), np.uint8),
        casting="unsafe",
    )
    symbols[offsets[1:] - 1] = _END_SYMBOL
    return symbols, offsets[:-1]
