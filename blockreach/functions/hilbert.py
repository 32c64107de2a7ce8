"""Hilbert curve indexing. Any contiguous index range covers a spatially compact region."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, getbit, lit, shiftright


def hilbert_index(x: Column, y: Column, bits: int) -> Column:
    """Return the Hilbert index of a cell in a 2^``bits`` by 2^``bits`` grid, for up to 30 bits.

    The index is computed one level at a time. The accumulator holds the partial index, with the orientation of the
    current quadrant in its two lowest bits.
    """
    if not 1 <= bits <= 30:
        raise ValueError(f"bits must be from 1 to 30, got {bits}")
    transitions = lit(
        [_state_transition(*inputs) for inputs in itertools.product((0, 1), repeat=4)]
    )

    def encode_level(acc: Column, level: Column) -> Column:
        transition_index = (
            acc.bitwiseAND(3) * 4 + getbit(x, level) * 2 + getbit(y, level)
        )
        return shiftright(acc, 2) * 16 + get(transitions, transition_index.cast("int"))

    return shiftright(
        aggregate(
            lit(list(reversed(range(bits)))), lit(0).cast("bigint"), encode_level
        ),
        2,
    )


def _state_transition(mirrored: int, transposed: int, x: int, y: int) -> int:
    """Pack a quadrant's position along the curve (high two bits) and its orientation (low two bits)."""
    right, up = (
        (y ^ mirrored, x ^ mirrored) if transposed else (x ^ mirrored, y ^ mirrored)
    )
    if not up:
        mirrored = mirrored ^ right
        transposed = transposed ^ 1
    return (3 * right ^ up) << 2 | mirrored << 1 | transposed
