"""A lossless prefilter that selects candidate text windows for embedding. It does not identify the matching item.

One edit changes at most q of a window's word q-grams. A window therefore cannot match any item segment of the same
width if it shares fewer q-grams with those segments than the allowed edits would preserve (Ukkonen, 1992). Each q-gram
is hashed into a bit set twice: alone and combined with the width. Hash collisions cost time but never cause false
negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from blockreach.kernels import arrays

_MAX_NGRAM_SIZE = 3
_LEAST_BITS, _MOST_BITS = 22, 30


class NgramPrefilter:
    """An n-gram bit set using up to 16 bits per item byte, capped at 128 MB. ``edits`` maps width to allowed edits."""

    def __init__(self, item_bytes: int) -> None:
        self._slot_bits = min(
            max((8 * item_bytes).bit_length(), _LEAST_BITS), _MOST_BITS
        )
        self._bits = np.zeros(1 << self._slot_bits - 3, np.uint8)
        self.edits: dict[int, int] = {}

    def add(
        self, symbols: np.ndarray, starts: np.ndarray, width: int, max_edits: int
    ) -> None:
        """Index the segments of length ``width`` at ``starts``. A given width must always use the same ``max_edits``."""
        self.edits[width], ngram_size = max_edits, _choose_ngram_size(width, max_edits)
        hashes = _hash_ngrams(
            symbols[starts[:, None] + np.arange(width)], ngram_size
        ).ravel()
        slots = self._slots(np.append(hashes, arrays.splitmix64(hashes + width)))
        np.bitwise_or.at(
            self._bits, slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8)
        )

    def windows(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the start positions of its candidate windows.

        The words in ``symbols`` must be zero-padded on both sides by at least one window width.
        """
        hits_by_size = {}
        for width, max_edits in self.edits.items():
            if (ngram_size := _choose_ngram_size(width, max_edits)) not in hits_by_size:
                hashes = _hash_ngrams(symbols, ngram_size)
                hits = np.flatnonzero(self._has(hashes) & (symbols[: len(hashes)] != 0))
                hits_by_size[ngram_size] = hits, hashes[hits]
            hits, hashes = hits_by_size[ngram_size]
            hits = hits[self._has(arrays.splitmix64(hashes + width))]
            min_hits = width - ngram_size + 1 - ngram_size * max_edits
            lows = hits[min_hits - 1 :] - (width - ngram_size)
            highs = hits[: len(lows)]
            lows, highs = lows[lows <= highs], highs[lows <= highs]
            lows[1:] = np.maximum(lows[1:], highs[:-1] + 1)
            yield width, arrays.concat_ranges(lows, highs - lows + 1)

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._slots(hashes)
        return self._bits.take(slots >> 3) >> (slots & 7).astype(np.uint8) & 1 == 1

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.uint64) >> 64 - self._slot_bits).view(np.int64)


def _choose_ngram_size(width: int, max_edits: int) -> int:
    """Return the largest n-gram size, up to the cap, for which the edits must leave at least one n-gram intact."""
    return min(width // (max_edits + 1), _MAX_NGRAM_SIZE)


def _hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    count = symbols.shape[-1] - ngram_size + 1
    hashes = symbols[..., :count]
    for offset in range(1, ngram_size):
        hashes = hashes * 0x2545F4914F6CDD1D + symbols[..., offset : offset + count]
    return hashes
