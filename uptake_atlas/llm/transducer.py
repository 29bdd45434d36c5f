"""A word-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A state holds the kind of the current word and its pending suffix, whose tokenization may still change. A transition
consumes one character and emits the number of tokens it finalises. There are far more states than a corpus visits,
so transitions are compiled lazily on first use.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer, normalizers

from uptake_atlas.llm.arrays import GOLDEN_GAMMA

START_STATE = 0

# The normalisation and pre-tokenization steps that the states encode, in tokenizer file format.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join((*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"))
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A lone surrogate never occurs in valid text, so it is a safe placeholder for special tokens.
_SPECIAL_TOKEN_SENTINEL = "\ud800"
_BETWEEN, _LETTERS, _DIGIT, _SYMBOLS, _APOSTROPHE = range(5)
_POINT_BITS, _SLOT_BITS, _COUNT_BITS = 21, 21, 24
_MOST_STATES = 400_000
_WORD_CACHE_SIZE = 1 << 16

State = tuple[int, str]


def validate_tokenizer_definition(definition: str) -> None:
    """Raise ``ValueError`` unless the JSON definition describes a tokenizer that can be compiled."""
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALISERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or not model.get("end_of_word_suffix")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only lower-casing, byte-level BPE tokenizers with word ends can be compiled."
        )


class Transducer:
    """The transducer for one tokenizer definition. State ids are assigned in discovery order from ``START_STATE``."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._word_end = model["end_of_word_suffix"]
        merges = (
            merge if isinstance(merge, str) else " ".join(merge)
            for merge in model["merges"]
        )
        self._ranks = {merge: rank for rank, merge in enumerate(merges)}
        tokens = (token.removesuffix(self._word_end) for token in model["vocab"])
        self._token_starts = {
            token[:length] for token in tokens for length in range(1, len(token) + 1)
        }
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        # Delegate character classification to the tokenizers library so that its Unicode version applies.
        config_without_vocab = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config_without_vocab))
        self._token_ends = lru_cache(_WORD_CACHE_SIZE)(self._merge)
        self._spelling = lru_cache(_WORD_CACHE_SIZE)(self._spell)
        self._forget()

    def prepare(self, text: str) -> str:
        """Normalise a text to NFC and replace each special token with the sentinel character."""
        segments = self._specials.split(text)
        return _SPECIAL_TOKEN_SENTINEL.join(
            (
                segment
                if unicodedata.is_normalized("NFC", segment)
                else normalizers.NFC().normalize_str(segment)
            )
            for segment in segments
        )

    def run(
        self, states: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all rows of ``points`` in lockstep from their ``states``. Return the final states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(points.T):
            keys = states << _POINT_BITS | column
            slots = (
                keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - _SLOT_BITS)
            ).view(np.int64)
            cached_keys, transitions = self._transitions.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            if len(misses):
                missing_keys = keys[misses].tolist()
                compiled = {key: self._compile(key) for key in set(missing_keys)}
                transitions[misses] = [compiled[key] for key in missing_keys]
                self._transitions[slots[misses]] = np.column_stack(
                    (missing_keys, transitions[misses])
                )
            states = transitions >> _COUNT_BITS
            token_counts += transitions & ((1 << _COUNT_BITS) - 1)
        return states, token_counts

    def bound_memory(self) -> None:
        """Reset the compiled states and transitions if there are too many states. A reset invalidates state ids."""
        if len(self._states) > _MOST_STATES:
            self._forget()

    def _forget(self) -> None:
        self._states: list[State] = [(_BETWEEN, "")]
        self._numbers = {self._states[START_STATE]: START_STATE}
        # Direct-mapped cache: a transition evicted by a hash collision is recompiled on its next use.
        self._transitions = np.full((1 << _SLOT_BITS, 2), -1, np.int64)

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _POINT_BITS)
        state = self._states[state_id]
        token_count = int(chr(code_point) == _SPECIAL_TOKEN_SENTINEL)
        for kind, encoded in self._spelling(" " if token_count else chr(code_point)):
            state, num_finalised = self._read(state, kind, encoded)
            token_count += num_finalised
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state] << _COUNT_BITS | token_count

    def _spell(self, character: str) -> list[State]:
        """Normalise a character and return the kind and byte-level encoding of each resulting character."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        encodings = []
        for normalised in self._library.normalizer.normalize_str(character):
            if not split(normalised):
                encodings.append((_BETWEEN, " "))
                continue
            kinds = (
                kind
                for kind, sample in ((_LETTERS, "a"), (_SYMBOLS, "#"))
                if len(split(sample + normalised)) == 1
            )
            encodings.append((next(kinds, _DIGIT), split(normalised)[0][0]))
        return encodings

    def _read(self, state: State, kind: int, encoded: str) -> tuple[State, int]:
        current_kind, pending = state
        if current_kind == _APOSTROPHE:
            if pending + encoded in _CONTRACTIONS:
                return (_BETWEEN, ""), self._count(pending + encoded)
            if any(
                contraction.startswith(pending + encoded)
                for contraction in _CONTRACTIONS
            ):
                return (_APOSTROPHE, pending + encoded), 0
            if pending == "'":
                return self._read((_SYMBOLS, pending), kind, encoded)
            state, finalised = self._read((_LETTERS, pending[1:]), kind, encoded)
            return state, self._count("'") + finalised
        if kind == _BETWEEN:
            return (_BETWEEN, ""), self._count(pending)
        if kind == _DIGIT:
            return (_BETWEEN, ""), self._count(pending) + self._count(encoded)
        if kind != current_kind:
            return (_APOSTROPHE if encoded == "'" else kind, encoded), self._count(
                pending
            )
        finalised = self._settled_ends(pending + encoded)
        return (kind, (pending + encoded)[max(finalised, default=0) :]), len(finalised)

    def _settled_ends(self, partial_word: str) -> set[int]:
        """Return the token boundaries that are final regardless of how the word continues.

        The token covering the last byte must start where the remaining suffix is a prefix of a vocabulary token, and
        BPE tokenizes the text before a boundary independently. A boundary is final if all such starts produce it.
        """
        starts = (
            start
            for start in range(len(partial_word))
            if partial_word[start:] in self._token_starts
        )
        return set.intersection(
            *(set(self._token_ends(partial_word[:start], "")) for start in starts)
        )

    def _count(self, word: str) -> int:
        return len(self._token_ends(word, self._word_end))

    def _merge(self, word: str, suffix: str) -> tuple[int, ...]:
        tokens = [*word[:-1], word[-1] + suffix] if word else []
        no_merge_rank = len(self._ranks)
        while ranks := [
            self._ranks.get(f"{left} {right}", no_merge_rank)
            for left, right in pairwise(tokens)
        ]:
            if (best_rank := min(ranks)) == no_merge_rank:
                break
            idx = ranks.index(best_rank)
            tokens[idx : idx + 2] = [tokens[idx] + tokens[idx + 1]]
        return tuple(accumulate(map(len, tokens)))
