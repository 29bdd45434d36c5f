"""NumPy helpers for processing a block of texts within a task: code points, word hashes and ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Flattened word arrays for a block of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate(([True], values[1:] != values[:-1]))[: len(values)]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, with a newline after each text, and the text offsets."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(encoded, np.uint32), lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )


def translate(
    code_points: np.ndarray, map_char: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Apply ``map_char`` to every character via a lookup table, calling it once per distinct character."""
    alphabet = np.concatenate(
        (np.arange(256), distinct(code_points[code_points > 255]))
    )
    lookup_table = np.zeros(alphabet[-1] + 1, dtype)
    lookup_table[alphabet] = [
        map_char(chr(code_point)) for code_point in alphabet.tolist()
    ]
    return lookup_table.take(code_points)


def hash_words(symbols: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    """Compute a 64-bit multilinear hash of each word (a run of non-zero ``symbols``). Every text must end in a zero."""
    boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    hashes = np.empty(0, np.uint64)
    if len(starts):
        span_lengths = np.diff(starts, append=len(symbols))
        terms = mix64(np.arange(span_lengths.max())).take(
            concat_ranges(0, span_lengths)
        )
        terms *= symbols[starts[0] :]
        hashes = mix64(np.add.reduceat(terms, starts - starts[0]))
    return TokenizedTexts(hashes, starts, ends, np.searchsorted(starts, text_offsets))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset, multiplier in enumerate(mix64(np.arange(ngram_size)) | np.uint64(1)):
        ngram_hashes += hashes[offset : offset + num_ngrams] * multiplier
    return mix64(ngram_hashes)
