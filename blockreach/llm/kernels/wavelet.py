"""Count and locate text units with a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Every byte in a batch is assigned a character class. A unit, such as a code point or a line, is defined by the classes
that start one. Summing rank queries over those classes gives the number of units before any byte, and a binary search
on that count finds where a given unit starts. The matrix uses three bits per byte, plus three for its rank directories.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays
from blockreach.llm.kernels import words

# A UTF-8 continuation byte, then the leading byte of a character that starts no larger unit, a word, a line, or both.
CONTINUATION, INNER, OPENS_WORD, OPENS_LINE, OPENS_BOTH = range(5)
UNIT_CLASSES = {
    "char": (INNER, OPENS_WORD, OPENS_LINE, OPENS_BOTH),
    "word": (OPENS_WORD, OPENS_BOTH),
    "line": (OPENS_LINE, OPENS_BOTH),
}


class BitVector:
    """Bits packed into 64-bit words, with a rank directory counting the set bits before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view(
            "<u8"
        )
        self._ones_before = arrays.starts(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = ends >> 6
        mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletMatrix:
    """One bit vector per symbol bit. Between levels, symbols are stably partitioned by that bit, zeros first."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self._levels = []
        for bit in reversed(range(n_bits)):
            is_one = symbols & (1 << bit) != 0
            self._levels.append((bit, BitVector(is_one)))
            if bit:
                symbols = np.concatenate([symbols[~is_one], symbols[is_one]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each position."""
        positions = np.append(ends, 0)
        for bit, level in self._levels:
            ones = level.ones(positions)
            positions = level.zeros + ones if symbol >> bit & 1 else positions - ones
        return positions[:-1] - positions[-1]

    def count(self, symbols: Sequence[int], ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        return sum(self.rank(symbol, ends) for symbol in symbols)

    def select(
        self,
        symbols: Sequence[int],
        counts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Find the last position in ``[low, high]`` preceded by at most ``counts`` occurrences of ``symbols``."""
        low, high = low.copy(), high.copy()
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending] + 1) >> 1
            within = self.count(symbols, middle) <= counts[pending]
            low[pending[within]], high[pending[~within]] = (
                middle[within],
                middle[~within] - 1,
            )
        return low


def cuts(
    texts: pa.Array, one_draw: pa.Array, other_draw: pa.Array, unit: str
) -> pa.Array:
    """Return each text's unit count ``n`` and the byte offsets of its ``first`` and ``second`` cut points.

    Each random draw places a cut after ``draw % (n + 1)`` units. Whitespace belongs to the preceding word, and leading
    whitespace to the first word.
    """
    draws = np.stack([one_draw.to_numpy(), other_draw.to_numpy()])
    results = [
        _compute_cut_offsets(texts[chunk], draws[:, chunk], UNIT_CLASSES[unit])
        for chunk in words.iter_chunks(texts)
    ]
    return pa.StructArray.from_arrays(
        list(np.hstack(results)), ["n", "first", "second"]
    )


def character_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Classify each byte of the concatenated UTF-8 texts that begin at offsets ``starts``."""
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    after_whitespace = np.roll(is_whitespace, 1)
    after_newline = np.roll(data == 0x0A, 1)
    starts = starts[starts < len(data)]
    after_whitespace[starts] = after_newline[starts] = True
    classes = (data & 0xC0 != 0x80).view(np.uint8)
    classes += (after_whitespace & ~is_whitespace) * np.uint8(OPENS_WORD - INNER)
    classes += after_newline * np.uint8(OPENS_LINE - INNER)
    return classes


def _compute_cut_offsets(
    texts: pa.Array, draws: np.ndarray, unit_classes: Sequence[int]
) -> np.ndarray:
    sizes = words.byte_lengths(texts)
    starts = arrays.starts(sizes)
    ends = np.cumsum(sizes)
    matrix = WaveletMatrix(
        character_classes(words.flat_bytes(texts), starts), OPENS_BOTH.bit_length()
    )
    units_before = matrix.count(unit_classes, starts)
    n = matrix.count(unit_classes, ends) - units_before
    offsets = [
        np.where(
            units > 0,
            matrix.select(unit_classes, units_before + units, starts, ends) - starts,
            0,
        )
        for units in np.sort(draws % (n + 1), axis=0)
    ]
    return np.stack([n, *offsets])
