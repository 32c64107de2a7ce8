"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each unit level of a shingle's weight has a Poisson process whose points are assigned to random signature components,
and each component keeps its earliest point. The probability that two bags agree on a component therefore equals their
weighted Jaccard similarity. Levels are not simulated individually: a process covers a range of levels, is split in half
only when it generates a point, and terminates once its time exceeds that of every component.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.llm.kernels import words

_SHINGLES_PER_BATCH = 200_000
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


class _PoissonProcesses(NamedTuple):
    """Poisson processes over ``levels`` adjacent weight levels; the shingle's weight covers the first ``reached``."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    levels: np.ndarray
    reached: np.ndarray


def sketch(texts: pa.Array, shingle_words: int, bands: int, rows: int) -> pa.Array:
    """Return each text's shingle count as ``size`` and one LSH key per signature band as ``buckets``."""
    sizes, band_keys = [], []
    for chunk in words.iter_chunks(texts):
        shingles, counts = _shingles(texts[chunk], shingle_words)
        offsets = np.append(0, np.cumsum(counts))
        for batch in arrays.bounded_slices(counts, _SHINGLES_PER_BATCH):
            signatures = compute_signatures(
                shingles[offsets[batch.start] : offsets[batch.stop]],
                counts[batch],
                bands * rows,
            )
            band_keys.append(signatures.reshape(-1, bands, rows).sum(axis=2).ravel())
        sizes.append(counts)
    buckets = arrays.nest(
        pa.array(np.concatenate(band_keys)), np.full(len(texts), bands)
    )
    return pa.StructArray.from_arrays(
        [np.concatenate(sizes), buckets], ["size", "buckets"]
    )


def bags(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's shingles, numbering duplicates so that bag overlap reduces to set intersection."""
    results = []
    for chunk in words.iter_chunks(texts):
        shingles, counts = _shingles(texts[chunk], shingle_words)
        _, occurrence_idx = arrays.spans(_count_shingle_runs(shingles, counts)[1])
        results.append(arrays.nest(pa.array(shingles + occurrence_idx), counts))
    return pa.concat_arrays(results)


def compute_signatures(
    shingles: np.ndarray, counts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the id of the earliest point in each of ``num_hashes`` components. Bags must be sorted and non-empty."""
    run_starts, weights = _count_shingle_runs(shingles, counts)
    # The top-level ranges are (0, 1], (1, 2], (2, 4] and so on, up to the shingle's weight.
    shingle_idx, range_idx = arrays.spans(np.frexp(weights - 1)[1].astype(np.int64) + 1)
    lower_bound = (1 << range_idx) >> 1
    seed = arrays.splitmix64(shingles[run_starts][shingle_idx] + range_idx)
    bag = arrays.parent_indices(counts)[run_starts][shingle_idx]
    active = _PoissonProcesses(
        bag,
        seed,
        np.zeros(len(seed)),
        (1 << range_idx) - lower_bound,
        weights[shingle_idx] - lower_bound,
    )

    min_times = np.full(len(counts) * num_hashes, np.inf)
    signatures = np.zeros(len(counts) * num_hashes, np.int64)
    stop_times = np.full(len(counts), np.inf)
    while len(active.bag):
        seed = arrays.splitmix64(active.seed)
        time = (
            active.time
            - np.log((seed >> 32) * 2.0**-32 + (0.5 + 2.0**-33)) / active.levels
        )
        active = _take(
            active._replace(seed=seed, time=time), time < stop_times[active.bag]
        )
        active, *siblings = _split_to_leaf_levels(active)

        slots = active.bag * num_hashes + (
            (active.seed & 0xFFFFFFFF) * num_hashes >> 32
        )
        np.minimum.at(min_times, slots, active.time)
        min_idx = np.flatnonzero(min_times[slots] == active.time)
        signatures[slots[min_idx]] = active.seed[min_idx]
        updated_bags = np.flatnonzero(np.bincount(active.bag[min_idx]))
        stop_times[updated_bags] = min_times.reshape(-1, num_hashes)[updated_bags].max(
            axis=1
        )
        if siblings:
            active = _PoissonProcesses(*map(np.concatenate, zip(active, *siblings)))
    return signatures.reshape(-1, num_hashes)


def _split_to_leaf_levels(processes: _PoissonProcesses) -> list[_PoissonProcesses]:
    """Bisect each process down to the level containing its point, dropping ranges above the shingle's weight.

    Returns the leaf processes first, followed by the sibling halves, which resume from the same time.
    """
    to_split = np.flatnonzero(processes.levels > 1)
    parts = [processes]
    if not len(to_split):
        return parts
    while len(to_split):
        seed = processes.seed[to_split] = arrays.splitmix64(processes.seed[to_split])
        half = processes.levels[to_split] = processes.levels[to_split] // 2
        is_upper = seed & 1
        reached = processes.reached[to_split]
        processes.reached[to_split] = reached - is_upper * half
        parts.append(
            _PoissonProcesses(
                processes.bag[to_split],
                ~seed,
                processes.time[to_split],
                half,
                reached - (1 - is_upper) * half,
            )
        )
        to_split = to_split[(half > 1) & (processes.reached[to_split] > 0)]
    return [_take(part, part.reached > 0) for part in parts]


def _take(processes: _PoissonProcesses, mask: np.ndarray) -> _PoissonProcesses:
    indices = np.flatnonzero(mask)
    return (
        processes
        if len(indices) == len(mask)
        else _PoissonProcesses(*(column[indices] for column in processes))
    )


def _count_shingle_runs(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each run of equal shingles within a bag."""
    run_starts = np.flatnonzero(
        arrays.run_start_mask(arrays.parent_indices(counts), shingles)
    )
    return run_starts, np.diff(run_starts, append=len(shingles))


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each lowercased text's sorted shingle hashes and their count. Short texts are padded to one shingle."""
    vocabulary, token_ids, counts = words.split(texts)
    padded_counts = np.maximum(counts, shingle_words)
    token_hashes = np.zeros(padded_counts.sum(), np.int64)
    token_hashes[arrays.concat_ranges(arrays.starts(padded_counts), counts)] = (
        words.hash_values(pc.utf8_lower(vocabulary))[token_ids]
    )
    hashes = np.zeros(max(len(token_hashes) - shingle_words + 1, 0), np.int64)
    for offset in range(shingle_words):
        hashes *= _HASH_MULTIPLIER
        hashes += token_hashes[offset : offset + len(hashes)]
    sizes = padded_counts - shingle_words + 1
    shingles = hashes[arrays.concat_ranges(arrays.starts(padded_counts), sizes)]
    for bag in np.split(shingles, np.cumsum(sizes)[:-1]):
        bag.sort()
    return shingles, sizes
