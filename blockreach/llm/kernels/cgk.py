"""Index benchmark items with the CGK embedding and search batches of texts for approximate matches.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk that emits one word per step and uses
a hash of the step and the word to decide whether to advance. Two walks that diverge at an edit eventually realign, so
a small edit distance becomes a small Hamming distance, and a few sampled steps form a locality-sensitive hash (LSH).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.llm.kernels import words
from blockreach.llm.kernels.sieve import NgramPrefilter

# A window has the same width as its item. Items longer than this many words are split into equal parts for indexing.
_MAX_PART_WORDS = 64
_KEYS_PER_WALK = 6
_STEPS_PER_KEY = 4
_STEPS_PER_SEGMENT = 10
_WALKS_PER_BATCH = 16
_MAX_WALKS = 1024
_NUM_TRIALS = 300
_WINDOWS_PER_BATCH = 2048
_CHUNK_BYTES = 8 << 20
# Added to every symbol so that the zero padding around a text also advances the walk with probability 1/2.
_PAD_SYMBOL = np.uint32(0x9E3779B9)


class WindowIndex(NamedTuple):
    """LSH index for item parts of one width: the number of ``walks``, the sorted ``keys`` and their ``items``."""

    walks: int
    keys: np.ndarray
    items: np.ndarray


class BenchmarkIndex(NamedTuple):
    """Benchmark items as 64-bit word hashes (``symbols``), with one LSH index per window width (``windows``)."""

    symbols: np.ndarray
    bounds: np.ndarray
    max_edits: np.ndarray
    sieve: NgramPrefilter
    windows: dict[int, WindowIndex]


def build_index(
    texts: pa.Array, max_edit_ratio: float, recall: float, min_fuzzy_words: int
) -> BenchmarkIndex:
    """Index the full text of every item. Items with fewer than ``min_fuzzy_words`` words must match exactly."""
    symbols, counts = _hash_words(texts)
    prefilter = NgramPrefilter(texts.nbytes)
    windows = {}
    walks_by_edits = {}
    for width, item_ids, starts in _parts(counts):
        edits = _max_allowed_edits(width, max_edit_ratio)
        prefilter.add(symbols, starts, width, edits)
        # Widths are ascending, and the narrowest window is the worst case for a given number of edits.
        if edits not in walks_by_edits:
            walks_by_edits[edits] = estimate_num_walks(width, edits, recall)
        keys = np.hstack(
            list(
                _generate_lsh_keys(
                    symbols[starts[:, None] + np.arange(width)], walks_by_edits[edits]
                )
            )
        )
        order = np.argsort(keys, axis=None)
        windows[width] = WindowIndex(
            walks_by_edits[edits],
            keys.ravel()[order],
            item_ids[order // keys.shape[1]].astype(np.int32),
        )
    max_edits = np.array(
        [
            _max_allowed_edits(count, max_edit_ratio) * (count >= min_fuzzy_words)
            for count in counts.tolist()
        ]
    )
    return BenchmarkIndex(
        symbols, np.append(0, np.cumsum(counts)), max_edits, prefilter, windows
    )


def add_to_prefilter(
    sieve: NgramPrefilter, texts: pa.Array, max_edit_ratio: float
) -> None:
    """Add items to the prefilter so that it accepts every window that an index of those items could match."""
    symbols, counts = _hash_words(texts)
    for width, _, starts in _parts(counts):
        sieve.add(symbols, starts, width, _max_allowed_edits(width, max_edit_ratio))


def may_hold_items(texts: pa.Array, sieve: NgramPrefilter) -> pa.Array:
    """Return whether each text contains a window that passes the prefilter."""
    has_candidate = np.zeros(len(texts), bool)
    for chunk in words.iter_chunks(texts, _CHUNK_BYTES):
        symbols, text_starts, _ = _padded(texts[chunk])
        for width, starts in sieve.windows(symbols):
            has_candidate[chunk][
                np.searchsorted(text_starts, starts + width) - 1
            ] = True
    return pa.array(has_candidate)


def find_items(texts: pa.Array, index: BenchmarkIndex) -> pa.Array:
    """Return the ``item`` ids found in each text, with the ``edits`` and ``end_word`` of each item's best match."""
    return pa.concat_arrays(
        [
            _search(texts[chunk], index)
            for chunk in words.iter_chunks(texts, _CHUNK_BYTES)
        ]
    )


def tokenize_words(texts: pa.Array) -> words.TokenizedBatch:
    """Split texts into lowercase alphanumeric words. In scripts written without spaces, each character is a word."""
    vocabulary, ids, counts = words.split(texts)
    casefolded = pc.replace_substring(pc.utf8_lower(vocabulary), "ß", "ss")
    cleaned = pc.replace_substring_regex(casefolded, r"[^\pL\pM\pN]+", " ")
    subtokens = words.split(
        pc.replace_substring_regex(
            cleaned, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )
    sizes = subtokens.counts[ids]
    token_ids = subtokens.ids[
        arrays.concat_ranges(arrays.starts(subtokens.counts)[ids], sizes)
    ]
    return words.TokenizedBatch(
        subtokens.vocabulary, token_ids, arrays.segment_sums(sizes, counts)
    )


def estimate_num_walks(width: int, edits: int, recall: float) -> int:
    """Estimate the number of walks needed to reach the target recall under the worst-case edit pattern.

    Simulates substitutions, insertions and deletions, either evenly spaced or clustered at the start or in the middle.
    A few hundred trials cannot detect rare misses, so the success rate of one walk is measured and discounted by 20%.
    """
    if not edits:
        return 1
    rng = np.random.default_rng(width)
    edit_idx = np.arange(edits)
    originals, noise = rng.integers(1, 1 << 62, (2, _NUM_TRIALS, width))
    original_keys = next(_generate_lsh_keys(originals, _WALKS_PER_BATCH))
    hit_rates = []
    for positions in (
        edit_idx * width // edits,
        edit_idx,
        edit_idx + (width - edits) // 2,
    ):
        substituted = np.where(np.isin(np.arange(width), positions), noise, originals)
        inserted = np.insert(originals, positions, noise[:, :edits], axis=1)
        deleted = np.pad(
            np.delete(originals, positions, axis=1), ((0, 0), (edits, edits))
        )
        for edited in (substituted, inserted, deleted):
            key_matches = (
                next(_generate_lsh_keys(windows, _WALKS_PER_BATCH)) == original_keys
                for windows in (edited[:, :width], edited[:, -width:])
            )
            hit_rates.append(
                np.logical_or(*key_matches)
                .reshape(_NUM_TRIALS, _KEYS_PER_WALK, -1)
                .any(axis=1)
                .mean()
            )
    for num_walks in range(1, _MAX_WALKS + 1):
        if 1 - (1 - 0.8 * min(hit_rates)) ** num_walks >= recall:
            return num_walks
    raise ValueError(
        f"{_MAX_WALKS} walks do not reach a recall of {recall} for {edits} edits in {width} words"
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the pattern's earliest best match in the text (Myers, 1999)."""
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, ids, counts = tokenize_words(texts)
    return words.hash_values(vocabulary)[ids], counts


def _max_allowed_edits(num_words: int, max_edit_ratio: float) -> int:
    return int(num_words * max_edit_ratio + 1e-9)


def _parts(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split items into parts and yield each distinct width with the item ids and start offsets of its parts.

    If a match is within a given edit ratio of its item, at least one of the item's parts is within that ratio too.
    """
    num_parts = -(-counts // _MAX_PART_WORDS)
    item_ids, part_idx = arrays.spans(num_parts)
    starts, ends = (
        counts[item_ids] * (part_idx + side) // num_parts[item_ids] for side in (0, 1)
    )
    for width in np.unique(ends - starts).tolist():
        has_width = ends - starts == width
        yield width, item_ids[has_width], arrays.starts(counts)[
            item_ids[has_width]
        ] + starts[has_width]


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, zero-padded so windows can extend past a text, and each text's start and end offsets."""
    word_hashes, counts = _hash_words(texts)
    ends = np.cumsum(counts + _MAX_PART_WORDS)
    symbols = np.zeros(ends.max(initial=0) + _MAX_PART_WORDS, np.int64)
    symbols[arrays.concat_ranges(ends - counts, counts)] = word_hashes
    return symbols, ends - counts, ends


def _search(texts: pa.Array, index: BenchmarkIndex) -> pa.Array:
    symbols, text_starts, text_ends = _padded(texts)
    prefiltered = index.sieve.windows(symbols)
    candidate_batches = (
        _find_candidates(symbols, starts, width, index.windows[width])
        for width, starts in prefiltered
    )
    candidates = np.unique(
        np.concatenate(
            [np.zeros(0, np.int64), *itertools.chain.from_iterable(candidate_batches)]
        )
    )
    item_ids, window_ends = np.divmod(candidates, len(symbols))
    text_idx = np.searchsorted(text_starts, window_ends) - 1

    matches = []
    group_starts = np.flatnonzero(arrays.run_start_mask(item_ids, text_idx))
    for group_start, group_end in zip(group_starts, [*group_starts[1:], len(item_ids)]):
        row_idx = text_idx[group_start]
        pattern = index.symbols[
            index.bounds[item_ids[group_start]] : index.bounds[
                item_ids[group_start] + 1
            ]
        ].tolist()
        low = max(window_ends[group_start] - 2 * len(pattern), text_starts[row_idx])
        high = min(window_ends[group_end - 1] + 2 * len(pattern), text_ends[row_idx])
        edits, end = find_best_match(pattern, symbols[low:high].tolist())
        if edits <= index.max_edits[item_ids[group_start]]:
            matches.append(
                (
                    row_idx,
                    item_ids[group_start],
                    edits,
                    low - text_starts[row_idx] + end,
                )
            )
    row_idx, *fields = np.array(sorted(matches), np.int64).reshape(-1, 4).T
    return arrays.write_records(
        row_idx, dict(zip(("item", "edits", "end_word"), fields)), len(texts)
    )


def _find_candidates(
    symbols: np.ndarray, starts: np.ndarray, width: int, index: WindowIndex
) -> Iterator[np.ndarray]:
    """Yield the (item, window end) pairs that share an LSH key, encoded as ``item * len(symbols) + end``."""
    for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch_starts = starts[offset : offset + _WINDOWS_PER_BATCH]
        pairs = []
        for keys in _generate_lsh_keys(
            symbols[batch_starts[:, None] + np.arange(width)], index.walks
        ):
            query_keys = keys.ravel()
            low = np.searchsorted(index.keys, query_keys)
            matched = np.flatnonzero(index.keys.take(low, mode="clip") == query_keys)
            sizes = (
                np.searchsorted(index.keys, query_keys[matched], "right") - low[matched]
            )
            item_ids = index.items[arrays.concat_ranges(low[matched], sizes)].astype(
                np.int64
            )
            pairs.append(
                np.unique(
                    item_ids * len(symbols)
                    + np.repeat(batch_starts[matched // keys.shape[1]], sizes)
                    + width
                )
            )
        yield np.unique(np.concatenate(pairs))


def _generate_lsh_keys(windows: np.ndarray, num_walks: int) -> Iterator[np.ndarray]:
    """Yield the LSH keys of each window, one batch of walks at a time.

    A walk advances half a word per step on average. Two walks that have realigned stay aligned until the next edit, so
    each key samples its steps from one segment of a few words, and the segments are spread over the whole walk.
    """
    num_windows, width = windows.shape
    num_steps = 2 * width - 1
    segment_steps = min(num_steps, _STEPS_PER_SEGMENT)
    padded = (
        np.pad(windows.astype(np.uint32), ((0, 0), (0, num_steps - width))).ravel()
        + _PAD_SYMBOL
    )
    for first_walk in range(0, num_walks, _WALKS_PER_BATCH):
        walk_idx = np.arange(min(num_walks - first_walk, _WALKS_PER_BATCH))
        step_multipliers = _hash_multipliers(
            4 * first_walk, (num_steps, len(walk_idx), 1)
        )
        shape = (_STEPS_PER_KEY, _KEYS_PER_WALK, len(walk_idx))
        segment_starts = _stratified_random_ints(
            4 * first_walk + 1, shape[1:], num_steps - segment_steps + 1
        )
        sampled_steps = segment_starts + _stratified_random_ints(
            4 * first_walk + 2, shape, segment_steps
        )
        key_multipliers = _hash_multipliers(4 * first_walk + 3, shape)
        embedded = np.empty((num_steps, len(walk_idx), num_windows), np.uint32)
        positions = np.tile(np.arange(num_windows) * num_steps, (len(walk_idx), 1))
        for step in range(num_steps):
            padded.take(positions, out=embedded[step], mode="clip")
            positions += embedded[step] * step_multipliers[step] >> 31
        keys = (embedded[sampled_steps, walk_idx] * key_multipliers[..., None]).sum(
            axis=0, dtype=np.uint32
        )
        yield keys.reshape(-1, num_windows).T


def _stratified_random_ints(seed: int, shape: tuple[int, ...], size: int) -> np.ndarray:
    """Return pseudorandom integers in ``[0, size)``, one from each equal-width stratum along the first axis."""
    return (
        (np.arange(shape[0]) * size + (_hash_multipliers(seed, shape).T >> 1) % size)
        // shape[0]
    ).T


def _hash_multipliers(seed: int, shape: tuple[int, ...]) -> np.ndarray:
    """Return pseudorandom multipliers that are deterministic across tasks."""
    return (
        arrays.splitmix64(np.arange(np.prod(shape)) + (seed << 32))
        .astype(np.uint32)
        .reshape(shape)
        | 1
    )
