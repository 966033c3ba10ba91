"""Bounded Levenshtein distance as a column expression, using a banded bit-parallel algorithm.

An alignment within the bound can only use diagonals within that bound of the main diagonal. One
column of this band is stored as two bit vectors marking the positive (`rises`) and negative
(`falls`) vertical deltas, and a few bitwise operations advance it by one character (Hyyrö, "A
Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.llm.columns import index_range, let

# The band of 2 * max_distance + 1 bits and a carry bit must fit in a signed 64-bit integer.
MAX_DISTANCE_BOUND = 30


def edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the edit distance in code points, or null if it exceeds `max_distance`."""
    if not 0 <= max_distance <= MAX_DISTANCE_BOUND:
        raise ValueError(f"the bound must lie between 0 and {MAX_DISTANCE_BOUND}")
    longer_first = F.when(
        F.length(left) >= F.length(right), F.array(left, right)
    ).otherwise(F.array(right, left))
    # Trimming the common prefix and suffix preserves the distance, as does reversing both strings.
    trimmed = let(let(longer_first, _trim_and_reverse), _trim_and_reverse)
    distance = let(
        F.transform(trimmed, characters),
        lambda pair: _banded_edit_distance(pair[0], pair[1], max_distance),
    )
    return F.when(F.abs(F.length(left) - F.length(right)) <= max_distance, distance)


def characters(text: Column) -> Column:
    """Split text into an array of code points."""
    return F.array_remove(F.split(text, ""), "")


def _trim_and_reverse(pair: Column) -> Column:
    def extend_prefix(length: Column, exponent: Column) -> Column:
        new_length = length + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.left(pair[0], new_length) == F.left(pair[1], new_length), new_length
        ).otherwise(length)

    exponents = F.sequence(F.log2(F.octet_length(pair[1]) + 1).cast("int"), F.lit(0))
    return let(
        F.aggregate(exponents, F.lit(0), extend_prefix),
        lambda prefix_length: F.transform(
            pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
        ),
    )


def _banded_edit_distance(
    row_chars: Column, col_chars: Column, max_distance: int
) -> Column:
    """Compute the banded distance. At column `pos`, bit b maps to row `pos - max_distance + b`."""
    band_mask = F.lit(2 ** (2 * max_distance + 1) - 1).cast("bigint")
    length_diff = F.size(row_chars) - F.size(col_chars)

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def compute_diagonal_zeros(state: Column, match_mask: Column) -> Column:
        carried = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carried.bitwiseOR(match_mask).bitwiseOR(state.falls).bitwiseAND(band_mask)
        )

    def compute_next_column(state: Column, diagonal_zeros: Column) -> Column:
        horizontal_positive = state.falls.bitwiseOR(
            bitwise_nor(diagonal_zeros, state.rises)
        )
        horizontal_negative = diagonal_zeros.bitwiseAND(state.rises)
        shifted_zeros = F.shiftright(diagonal_zeros, 1)
        return _build_state(
            rises=horizontal_negative.bitwiseOR(
                bitwise_nor(shifted_zeros, horizontal_positive)
            ),
            falls=shifted_zeros.bitwiseAND(horizontal_positive),
            distance=state.distance
            + 1
            - F.getbit(diagonal_zeros, max_distance + length_diff),
        )

    def advance(state: Column, pos: Column) -> Column:
        match_mask = sum(
            F.when(
                F.get(row_chars, pos + (bit - max_distance)) == col_chars[pos], 2**bit
            ).otherwise(0)
            for bit in range(2 * max_distance + 1)
        )
        diagonal_zeros = let(
            match_mask.cast("bigint"), lambda bits: compute_diagonal_zeros(state, bits)
        )
        next_state = let(diagonal_zeros, lambda bits: compute_next_column(state, bits))
        # Short-circuit once past the bound: the distance never decreases along a diagonal.
        return F.when(state.distance > max_distance, state).otherwise(next_state)

    initial_state = _build_state(
        band_mask - (2**max_distance - 1), F.lit(0).cast("bigint"), length_diff
    )
    return F.aggregate(
        index_range(F.size(col_chars)),
        initial_state,
        advance,
        lambda state: F.when(state.distance <= max_distance, state.distance),
    )


def _build_state(rises: Column, falls: Column, distance: Column) -> Column:
    return F.struct(*alias_columns(rises=rises, falls=falls, distance=distance))
