"""LSH band keys that collide with high probability for texts with an edit rate of up to about one in twenty.

Each band combines the MinHash of the character n-grams in each quarter of a text. An edit changes only the n-grams
that contain it, so the collision probability depends on the edit rate rather than the text length. Fingerprint cells
are unsuitable as keys, because random walks over long texts with that many edits are rarely aligned. All four quarters
must match, so a shared header or footer does not produce a candidate pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from uptake_atlas.llm.arrays import (
    to_code_points,
    distinct,
    hash_ngrams,
    find_run_starts,
    mix64,
)

BANDS = 40

_CHUNKS_PER_TEXT = 4
_NARROWEST, _WIDEST = 2, 8
# Every band scans all the hashes of a block, so a block should fit in the CPU cache.
_BLOCK_CHARS = 1 << 16


def compute_band_keys(texts: Sequence[str], seed: int = 0) -> np.ndarray:
    """Return one row of ``BANDS`` keys per text. Keys are comparable only if computed with the same ``seed``."""
    lengths = np.array([len(text) for text in texts], np.int64)
    # Short texts need small n-grams. Scale boundaries are staggered by band, so similar lengths differ in few bands.
    scales = (np.log2(lengths + 1)[:, None] + np.arange(BANDS) / BANDS).astype(np.int64)
    ngram_sizes = np.clip(scales - 2, _NARROWEST, _WIDEST)
    salts = mix64(np.arange(BANDS) + BANDS * seed)
    keys = mix64(scales) + salts
    for ngram_size in distinct(ngram_sizes.ravel()).tolist():
        rows = np.flatnonzero(
            (ngram_sizes == ngram_size).any(axis=1)
            & (lengths >= ngram_size + _CHUNKS_PER_TEXT - 1)
        )
        for block in filter(
            len,
            np.split(rows, find_run_starts(np.cumsum(lengths[rows]) // _BLOCK_CHARS)),
        ):
            keys[block] += _minhash_quarters(
                [texts[row] for row in block], ngram_size, salts
            ) * (ngram_sizes[block] == ngram_size)
    return mix64(keys).view(np.int64)


def _minhash_quarters(
    texts: Sequence[str], ngram_size: int, salts: np.ndarray
) -> np.ndarray:
    """Combine the MinHashes of a text's quarters into one hash per salt. Each quarter must contain an n-gram."""
    code_points, offsets = to_code_points(texts)
    ngrams = hash_ngrams(code_points.astype(np.uint64), ngram_size).astype(np.uint32)
    # The extra chunk after the last quarter holds the n-grams that extend past the end of the text.
    boundaries = (
        offsets[:-1, None]
        + (np.diff(offsets) - ngram_size)[:, None]
        * np.arange(_CHUNKS_PER_TEXT + 1)
        // _CHUNKS_PER_TEXT
    )
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(ngrams * multiplier, boundaries.ravel())
            for multiplier in salts.astype(np.uint32) | 1
        ]
    )
    hashes = np.zeros((len(texts), len(salts)), np.uint64)
    for chunk in range(_CHUNKS_PER_TEXT):
        hashes = mix64(hashes + minhashes[chunk :: _CHUNKS_PER_TEXT + 1])
    return hashes
