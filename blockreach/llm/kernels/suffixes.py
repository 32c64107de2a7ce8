"""Per-shard suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and its LCP values."""

from __future__ import annotations

import numpy as np

from blockreach.kernels import arrays

_EMPTY = -1
# Vectorization is not worth the overhead for blocks smaller than this.
_MIN_BLOCK_SIZE = 48


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of non-negative integers."""
    if not len(text):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(text.astype(np.int32) + 1, np.int32(0)))[1:]


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the common prefix length of its suffix and the preceding one in sorted order.

    This is the permuted LCP array (Kärkkäinen, Manzini and Puglisi, 2009). If both suffixes follow the same byte,
    the value is the previous position's minus 1, so only the irreducible positions are compared, eight bytes at a time.
    """
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.append(size, suffix_array[:-1])[:size]
    padded = np.append(text, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=1)

    is_reducible = (
        (padded[previous - 1] == np.roll(text, 1)) & (previous > 0) & (previous < size)
    )
    is_reducible[:1] = False
    start = pos = np.flatnonzero(~is_reducible)
    prev_pos = previous[start]
    match_ends = np.zeros(size, np.int64)
    while len(start):
        difference = uint64_view[pos] ^ uint64_view[prev_pos]
        n_equal = np.minimum(
            np.bitwise_count(~difference & (difference - 1)) >> 3,
            size - np.maximum(pos, prev_pos),
        )
        match_ends[start] = pos + n_equal
        pending = np.flatnonzero(n_equal == 8)
        start = start[pending]
        pos = pos[pending] + 8
        prev_pos = prev_pos[pending] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS recursively. The text must end with a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    names = _name_substrings(text, lms_starts)
    lms_order = (
        _sort_suffixes(names) if names.max() + 1 < len(names) else np.argsort(names)
    )
    return _induced_sort(text, is_s_type, lms_starts[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next suffix), as determined by the next differing symbol."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _name_substrings(text: np.ndarray, lms_starts: np.ndarray) -> np.ndarray:
    """Return the dense rank of each LMS substring, which spans from one start to the next, inclusive.

    Most are only a few symbols long, so they are sorted by as many symbols at a time as fit in a machine word, which
    saves two of the four scans. A substring sorts after a longer one with the same prefix, because only the shorter
    one has an S-type suffix at the position where it ends.
    """
    pad_symbol = int(text.max()) + 1
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    bits = pad_symbol.bit_length()
    symbols_per_key = (63 - len(lms_starts).bit_length()) // bits
    ranks = np.zeros(len(lms_starts), np.int64)
    tied = np.arange(len(lms_starts))
    depth = 0
    while len(tied):
        keys = ranks[tied]
        pos = lms_starts[tied] + depth
        remaining = lengths[tied] - depth
        for step in range(symbols_per_key):
            keys <<= bits
            keys |= np.where(
                step < remaining, text.take(pos + step, mode="clip"), pad_symbol
            )
        order = np.argsort(keys)
        indices = np.arange(len(tied))
        tied = tied[order]
        keys = keys[order]
        depth = depth + symbols_per_key
        is_run_start = arrays.run_start_mask(keys)
        was_run_start = arrays.run_start_mask(keys >> bits * symbols_per_key)
        ranks[tied] += np.maximum.accumulate(
            indices * is_run_start
        ) - np.maximum.accumulate(indices * was_run_start)
        tied = tied[
            (remaining[order] >= symbols_per_key)
            & ~(is_run_start & np.append(is_run_start[1:], True))
        ]
    return (np.cumsum(np.bincount(ranks) > 0, dtype=np.int32) - 1)[ranks]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """From the sorted LMS suffixes, induce L-type suffixes in a forward scan and S-type ones in a backward scan."""
    counts = np.bincount(text)
    bucket_ends = np.cumsum(counts)
    s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
    s_type_slots = arrays.concat_ranges(bucket_ends - s_type_counts, s_type_counts)

    # Suffix 0 induces nothing, so it is a safe placeholder for slots that must not block the first scan.
    suffix_array = np.full(len(text), _EMPTY)
    suffix_array[s_type_slots] = 0
    lms_counts = np.bincount(text[sorted_lms], minlength=len(counts))
    suffix_array[arrays.concat_ranges(bucket_ends - lms_counts, lms_counts)] = (
        sorted_lms
    )
    _scan(
        suffix_array,
        np.append(np.int32(-1), np.where(is_s_type, -1, text)[:-1]),
        bucket_ends - counts,
    )
    suffix_array[s_type_slots[1:]] = _EMPTY
    _scan(
        suffix_array[::-1],
        np.append(np.int32(-1), np.where(is_s_type, text, -1)[:-1]),
        len(text) - bucket_ends,
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Append each suffix's predecessor in the text to the bucket given by ``prev_symbols``, unless that is -1.

    All entries up to the next empty slot are final, so they are processed as one vectorized block. If the block is too
    small, the scan falls back to a scalar loop for a fixed number of entries.
    """
    suffix_view, symbol_view, head_view = map(
        memoryview, (suffix_array, prev_symbols, bucket_heads)
    )
    pos = 0
    lookahead = 1024
    indices = np.arange(len(suffix_array))
    while pos < len(suffix_array):
        block = suffix_array[pos : pos + lookahead]
        gap = block.argmin()
        block = block[:gap] if block[gap] == _EMPTY else block
        if len(block) < _MIN_BLOCK_SIZE:
            for suffix in suffix_view[pos : pos + 2 * _MIN_BLOCK_SIZE]:
                if (symbol := symbol_view[suffix]) >= 0:
                    suffix_view[head_view[symbol]] = suffix - 1
                    head_view[symbol] += 1
            pos += 2 * _MIN_BLOCK_SIZE
            continue
        pos = pos + len(block)
        lookahead = max(4 * len(block), 1024)
        keys = prev_symbols.take(block).astype(np.int64) << 32 | indices[: len(block)]
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        bucket = keys >> 32
        key_indices = indices[: len(keys)]
        run_starts = key_indices.copy()
        run_starts[1:] *= bucket[1:] != bucket[:-1]
        slots = (
            bucket_heads.take(bucket) + key_indices - np.maximum.accumulate(run_starts)
        )
        suffix_array[slots] = block.take(keys & 0xFFFFFFFF) - 1
        np.maximum.at(bucket_heads, bucket, slots + 1)
