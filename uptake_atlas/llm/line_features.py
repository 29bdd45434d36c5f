"""Language-agnostic line features: character class frequencies, word statistics and repetition ratios."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from uptake_atlas.llm.arrays import (
    to_code_points,
    hash_ngrams,
    hash_words,
    owners,
    mix64,
    translate,
)

NUM_FEATURES = 16

_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _EMPHASIS, _PUNCTUATION, _SYMBOL = range(8)
_PUNCTUATION_CLASSES = {
    _STOP: ".…。",
    _EMPHASIS: "!?¡¿！？",
    _PUNCTUATION: ",;:'\"()-‘’“”«»–—、，",
}


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts, concatenated in order. Every text has at least one line."""

    per_text: np.ndarray
    visible_chars: np.ndarray
    features: np.ndarray


def extract_line_features(texts: Sequence[str]) -> LineFeatures:
    """Split texts on line feeds and compute ``NUM_FEATURES`` features for each line."""
    code_points, text_offsets = to_code_points(texts)
    line_ends = np.flatnonzero(code_points == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1)
    lines_per_text = np.diff(np.searchsorted(line_ends, text_offsets))
    char_classes = translate(code_points, _classify_character, np.uint8)
    class_counts = np.bincount(
        owners(line_lengths) * 8 + char_classes, minlength=8 * len(line_ends)
    ).reshape(-1, 8)
    visible_chars = line_lengths - class_counts[:, _SPACE]

    words = hash_words(
        (code_points + 1) * (char_classes != _SPACE), np.append(0, line_ends + 1)
    )
    word_counts = np.diff(words.offsets)
    word_to_line = owners(word_counts)
    word_lengths = words.ends - words.starts
    line_word_hashes = words.hashes + mix64(np.arange(len(line_ends)))[word_to_line]
    trigram_hashes = hash_ngrams(
        words.hashes + mix64(owners(lines_per_text))[word_to_line], 3
    )

    def word_fraction(line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, minlength=len(line_ends)) / np.maximum(
            word_counts, 1
        )

    first_char_class = char_classes[np.append(words.starts, 0)[words.offsets[:-1]]]
    last_char_class = char_classes[np.append(0, words.ends - 1)[words.offsets[1:]]]
    features = (
        np.sqrt(class_counts[:, _UPPER:] / line_lengths[:, None]),
        np.log1p(visible_chars),
        np.log1p(visible_chars / np.maximum(word_counts, 1)),
        word_fraction(word_to_line[word_lengths <= 3]),
        word_fraction(word_to_line[char_classes[words.starts] > _UPPER]),
        word_fraction(word_to_line[char_classes[words.ends - 1] == _SYMBOL]),
        word_fraction(word_to_line[1:][line_word_hashes[1:] == line_word_hashes[:-1]]),
        word_fraction(_lines_with_repeated_hashes(line_word_hashes, word_to_line)),
        word_fraction(
            _lines_with_repeated_hashes(
                trigram_hashes, word_to_line[: len(trigram_hashes)]
            )
        ),
        first_char_class == _UPPER,
        last_char_class == _STOP,
    )
    return LineFeatures(
        lines_per_text, visible_chars, np.column_stack(features).astype(np.float32)
    )


def _lines_with_repeated_hashes(
    hashes: np.ndarray, line_indices: np.ndarray
) -> np.ndarray:
    """Return the line index of every occurrence of a repeated hash.

    Line indices are packed into the low bits because a plain sort is fastest.
    """
    index_bits = np.uint64(int(line_indices.max(initial=0)).bit_length())
    packed = np.sort(hashes << index_bits | line_indices.astype(np.uint64))
    equals_next = packed[1:] >> index_bits == packed[:-1] >> index_bits
    is_repeated = (np.append(False, equals_next) | np.append(equals_next, False))[
        : len(packed)
    ]
    return (packed[is_repeated] & ((np.uint64(1) << index_bits) - np.uint64(1))).view(
        np.int64
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return (
        _DIGIT
        if character.isdigit()
        else next(
            (
                char_class
                for char_class in _PUNCTUATION_CLASSES
                if character in _PUNCTUATION_CLASSES[char_class]
            ),
            _SYMBOL,
        )
    )
