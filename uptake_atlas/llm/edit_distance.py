"""Bounded edit distance between two string columns, using only native Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptake_atlas.llm.corpus import let
from uptake_atlas.operators.joins import bit_mask

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed 64-bit word.
MAX_SUPPORTED_EDITS = 30


def within_edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``.

    The common prefix and suffix are stripped first, since they do not affect the distance.
    """

    def check_distance(remainders: Column) -> Column:
        def strip_suffix(side: int, suffix_length: Column) -> Column:
            return _to_char_array(
                F.left(remainders[side], F.length(remainders[side]) - suffix_length)
            )

        trimmed = let(
            _common_affix_length(remainders[0], remainders[1], F.right),
            lambda suffix_length: F.array(
                strip_suffix(0, suffix_length), strip_suffix(1, suffix_length)
            ),
        )
        return let(
            trimmed,
            lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits)
            <= max_edits,
        )

    def strip_prefix(prefix_length: Column) -> Column:
        return F.array(
            F.substr(shorter, prefix_length + 1), F.substr(longer, prefix_length + 1)
        )

    return let(
        let(_common_affix_length(shorter, longer, F.left), strip_prefix), check_distance
    )


def bigram_parity_signature(text: Column) -> Column:
    """Return a 64-bit signature in which each bit is the parity of the number of character bigrams hashed to it."""

    def compute_parities(encoded: Column) -> Column:
        def flip_bit(bits: Column, start: Column) -> Column:
            return bits.bitwiseXOR(bit_mask(F.hash(F.substr(encoded, start, F.lit(8)))))

        return F.aggregate(
            F.sequence(F.lit(1), F.length(encoded) - 4, F.lit(4)),
            F.lit(0).cast("long"),
            flip_bit,
        )

    # UTF-32 is fixed-width, so a bigram can be sliced out without scanning from the start of the text.
    return let(
        F.encode(F.concat(F.lit("\n"), text, F.lit("\n")), "UTF-32"), compute_parities
    )


def passes_parity_filter(
    left: Column, right: Column, length_diff: Column, max_edits: int
) -> Column:
    """Apply a cheap prefilter to two parity signatures. Strings within ``max_edits`` always pass.

    A substitution flips at most 4 bits, and an insertion or deletion at most 3.
    """
    return F.bit_count(left.bitwiseXOR(right)) + length_diff <= 4 * max_edits


def _to_char_array(text: Column) -> Column:
    return F.slice(F.split(text, ""), 1, F.length(text))


def _common_affix_length(
    shorter: Column, longer: Column, take_affix: Callable[[Column, Column], Column]
) -> Column:
    """Find the length of the common prefix (``F.left``) or suffix (``F.right``) by binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_match(matched: Column, power: Column) -> Column:
            candidate = matched + bit_mask(power).cast("int")
            return F.when(
                (candidate <= max_length)
                & (take_affix(shorter, candidate) == take_affix(longer, candidate)),
                candidate,
            ).otherwise(matched)

        return F.aggregate(
            F.sequence(F.length(F.bin(max_length)) - 1, F.lit(0)),
            F.lit(0),
            extend_match,
        )

    return let(F.length(shorter), binary_search)


def _banded_edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if it is at most ``max_edits``, otherwise some larger value.

    Uses the banded bit-vector algorithm (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
    distances"). Each step processes one column of the distance matrix, with one bit per diagonal. The state fields
    ``rises`` and ``falls`` are the positive and negative vertical deltas (VP and VN). ``hp`` marks the positive
    horizontal deltas and ``d0`` the zero diagonal deltas.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    length_diff = F.size(longer) - F.size(shorter)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return F.struct(
            vp.alias("rises"), vn.alias("falls"), distance.alias("distance")
        )

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def step(state: Column, column: Column) -> Column:
        def match_bit(bit: int) -> Column:
            return F.when(
                F.get(longer, column + (bit - max_edits)) == F.get(shorter, column),
                1 << bit,
            ).otherwise(0)

        def compute_d0(matches: Column) -> Column:
            carried = (matches.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return (
                carried.bitwiseOR(matches).bitwiseOR(state.falls).bitwiseAND(band_mask)
            )

        def advance(d0: Column) -> Column:
            hp = state.falls.bitwiseOR(bitwise_nor(d0, state.rises))
            d0_shifted = F.shiftright(d0, 1)
            vp = d0.bitwiseAND(state.rises).bitwiseOR(bitwise_nor(d0_shifted, hp))
            return make_state(
                vp,
                d0_shifted.bitwiseAND(hp),
                state.distance + 1 - F.getbit(d0, length_diff + max_edits),
            )

        matches = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            map(match_bit, range(2 * max_edits + 1)),
        )
        is_done = (state.distance > max_edits) | (column == F.size(shorter))
        return F.when(is_done, state).otherwise(let(let(matches, compute_d0), advance))

    initial_state = make_state(
        F.lit(band_mask >> max_edits << max_edits).cast("long"),
        F.lit(0).cast("long"),
        length_diff,
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(shorter)), initial_state, step
    ).distance
