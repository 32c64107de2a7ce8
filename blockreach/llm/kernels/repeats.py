"""Kernels for finding duplicate byte windows: anchor selection, segmentation and matching within a shard.

A window's *anchor* is a content-defined substring (a mod-minimizer; Groot Koerkamp and Pibiri, 2024), so identical
windows have identical anchors. Adjacent windows usually share an anchor, in which case they form one *segment*.
A *chain* is a run of adjacent segments, with boundaries determined by their anchors. Each text has a unique ``ref``.
Hashes are used only for partitioning; windows are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays
from blockreach.llm.kernels import suffixes, words

_SEGMENT = np.dtype(
    [("ref", "<i8"), ("anchor", "<i8"), ("start", "<i4"), ("windows", "u1")]
)
_SEGMENT_LOCATION = np.dtype([("anchor", "<i8"), ("start", "<i4"), ("windows", "u1")])
# Number of low anchor bits that are not part of the pool id.
_LOW_BITS = 32
_SEED_BYTES = 7
_MAX_RUN = 127
_SCAN_BYTES = 1 << 17
_POOL_BYTES = 16 << 20
_REMOVAL_CHUNK_BYTES = 4 << 20
# On average, one in this many anchors starts a chain. Chains are capped at four times this many segments.
CHAIN_SEGMENTS = 16
# Sentinel ref for a marker segment, which represents an anchor shared by multiple texts.
NO_TEXT = 0


def pool_anchors(
    batches: Iterator[pa.RecordBatch], window: int, pools: int
) -> Iterator[pa.RecordBatch]:
    """Partition the segments of ``data`` into pools by anchor, with one packed value per pool and chunk of texts.

    Segments whose anchor occurs in multiple texts of a chunk are already known to repeat. They are partitioned by text
    and flagged as ``repeated``. Only one marker is partitioned by anchor, so that frequent anchors do not cause skew.
    """
    for batch in batches:
        for chunk in words.iter_chunks(batch["data"], _POOL_BYTES):
            refs, unique_idx = np.unique(
                batch["ref"][chunk].to_numpy(), return_index=True
            )
            texts = batch["data"][chunk].take(unique_idx)
            segment_chunks = [
                _extract_segments(texts[subchunk], refs[subchunk], window)
                for subchunk in words.iter_chunks(texts, _SCAN_BYTES)
            ]
            segments = np.concatenate(segment_chunks)
            segments["anchor"] %= pools << _LOW_BITS
            is_repeated, marker_idx = _find_shared_anchors(
                segments["anchor"], segments["ref"]
            )
            markers = segments[marker_idx]
            markers["ref"], markers["windows"] = NO_TEXT, 0
            unresolved = np.concatenate([segments[~is_repeated], markers])
            known_repeats = segments[is_repeated]
            yield _serialize_pools(unresolved, unresolved["anchor"] >> _LOW_BITS, False)
            yield _serialize_pools(known_repeats, known_repeats["ref"] % pools, True)


def find_repeated_anchors(pool: pa.Table, pools: int) -> pa.Table:
    """Select the segments in a pool whose anchor occurs in multiple texts, and repartition them by text."""
    unresolved, known_repeats = (
        _deserialize_pools(pool.filter(pool["repeated"].to_numpy() == flag))
        for flag in (False, True)
    )
    is_repeated, _ = _find_shared_anchors(unresolved["anchor"], unresolved["ref"])
    segments = np.concatenate(
        [known_repeats, unresolved[is_repeated & (unresolved["windows"] > 0)]]
    )
    return pa.Table.from_batches(
        [_serialize_pools(segments, segments["ref"] % pools, True)]
    )


def places_by_text(pool: pa.Table) -> pa.Table:
    """Deduplicate a pool's segments and pack their locations into one ``places`` value per ``ref``."""
    segments = _deserialize_pools(pool)
    segments = segments[np.lexsort((segments["start"], segments["ref"]))]
    segments = segments[arrays.run_start_mask(segments["ref"], segments["start"])]
    refs, counts = np.unique(segments["ref"], return_counts=True)
    locations = (
        segments[list(_SEGMENT_LOCATION.names)].astype(_SEGMENT_LOCATION).view(np.uint8)
    )
    return pa.table(
        {
            "ref": refs,
            "places": arrays.binary(locations, counts * _SEGMENT_LOCATION.itemsize),
        }
    )


def cut_chains(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chain in each text's ``places``, with its minimum ``anchor``, ``bytes`` and ``places``."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in words.iter_chunks(batch["data"], _REMOVAL_CHUNK_BYTES)
    ):
        text_idx, locations = _places(rows)
        start = locations["start"].astype(np.int64)
        is_boundary = arrays.run_start_mask(
            text_idx, start - arrays.starts(locations["windows"].astype(np.int64))
        )
        is_boundary |= locations["anchor"] % CHAIN_SEGMENTS == 0
        position_in_run = arrays.spans(
            np.diff(np.flatnonzero(is_boundary), append=len(is_boundary))
        )[1]
        chain_starts = np.flatnonzero(position_in_run % (4 * CHAIN_SEGMENTS) == 0)
        counts = np.diff(chain_starts, append=len(locations))
        text_idx = text_idx[chain_starts]
        start = start[chain_starts]
        sizes = arrays.segment_sums(locations["windows"], counts) + window - 1
        chains = _build_excerpt_batch(
            rows,
            "data",
            text_idx,
            start,
            start,
            sizes,
            np.minimum.reduceat(locations["anchor"], chain_starts),
        )
        yield chains.append_column(
            "places",
            arrays.binary(
                locations.view(np.uint8), counts * _SEGMENT_LOCATION.itemsize
            ),
        )


def match_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split chains or segments, already sorted by anchor, into shards and yield spans that duplicate an earlier text.

    Duplicate spans have null ``anchor`` and ``bytes``. Spans that a shard cannot resolve are emitted with both set.
    For chains, these are the segments containing a window with no earlier match in the shard. For segments, they are
    the unmatched windows whose anchor may continue into the previous or next shard.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > shard_rows:
            yield from _match_shard(buffer[:shard_rows], window)
            buffer = buffer[shard_rows:]
    if buffer:
        yield from _match_shard(buffer, window)


def remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove spans, given in any order, from each text. Return the merged ``spans`` and the ``kept`` bytes."""
    text_idx, fields = arrays.read_records(spans)
    text_idx, start, end = _merge_spans(text_idx, fields["start"], fields["end"])
    sizes = words.byte_lengths(data)
    content = words.flat_bytes(data)
    boundaries = (
        arrays.starts(sizes)[text_idx, None] + np.column_stack([start, end])
    ).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(content)),
    )
    remaining = arrays.binary(
        content[keep_mask],
        sizes - np.bincount(text_idx, end - start, len(sizes)).astype(np.int64),
    )
    merged_spans = arrays.write_records(
        text_idx, {"start": start, "end": end}, len(sizes)
    )
    return pa.StructArray.from_arrays([merged_spans, remaining], ["spans", "kept"])


def _extract_segments(texts: pa.Array, refs: np.ndarray, window: int) -> np.ndarray:
    """Split texts into segments. A window's anchor offset is that of its minimum-hash seed, modulo ``max_run``."""
    sizes = words.byte_lengths(texts)
    counts = np.maximum(sizes - window + 1, 0)
    padded = np.append(words.flat_bytes(texts), np.zeros(8, np.uint8))
    if not counts.any():
        return np.zeros(0, _SEGMENT)
    int64_view = np.ndarray(len(padded) - 8, "<i8", padded, strides=1)
    seed_bytes = min(window, _SEED_BYTES)
    num_seeds = window - seed_bytes + 1
    max_run = min(max(num_seeds // 2, 1), _MAX_RUN)

    minimizers = (int64_view << 64 - 8 * seed_bytes) * 0x2545F4914F6CDD1D & -(
        1 << 32
    ) | np.arange(len(int64_view))
    covered = 1
    while step := min(covered, num_seeds - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    window_starts = arrays.concat_ranges(arrays.starts(sizes), counts)
    anchor_starts = (
        window_starts
        + (np.arange(num_seeds) % max_run)[
            (minimizers[window_starts] & 0xFFFFFFFF) - window_starts
        ]
    )
    first_windows = np.flatnonzero(arrays.run_start_mask(anchor_starts))

    segments = np.zeros(len(first_windows), _SEGMENT)
    anchor = np.zeros(len(first_windows), np.int64)
    anchor_bytes = window - max_run + 1
    for offset in range(0, anchor_bytes, 8):
        anchor = arrays.splitmix64(
            anchor
            + (
                int64_view[anchor_starts[first_windows] + offset]
                << 8 * max(offset + 8 - anchor_bytes, 0)
            )
        )
    text_idx = np.searchsorted(np.cumsum(counts), first_windows, side="right")
    segments["ref"], segments["anchor"] = refs[text_idx], anchor
    segments["start"] = window_starts[first_windows] - arrays.starts(sizes)[text_idx]
    segments["windows"] = np.diff(first_windows, append=len(window_starts))
    return segments


def _find_shared_anchors(
    anchors: np.ndarray, refs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of entries whose anchor has multiple distinct refs, and the index of one entry per such anchor."""
    order = np.argsort(anchors)
    is_group_start = arrays.run_start_mask(anchors[order])
    group_ids = np.cumsum(is_group_start) - 1
    has_multiple_refs = np.zeros(len(order), bool)
    has_multiple_refs[
        group_ids[arrays.run_start_mask(refs[order]) & ~is_group_start]
    ] = True
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[has_multiple_refs[group_ids]]] = True
    return is_repeated, order[is_group_start & has_multiple_refs[group_ids]]


def _serialize_pools(
    segments: np.ndarray, pool: np.ndarray, is_repeated: bool
) -> pa.RecordBatch:
    """Serialize each pool's segments, transposing the bytes so that refs and zeros compress well in the shuffle."""
    order = np.argsort(
        pool.astype(np.min_scalar_type(pool.max(initial=0))), kind="stable"
    )
    pool_ids, pool_starts = np.unique(pool[order], return_index=True)
    table = segments.view(np.uint8).reshape(-1, _SEGMENT.itemsize)
    packed = pa.array(
        [
            table.take(indices, axis=0).T.tobytes()
            for indices in np.split(order, pool_starts)[1:]
        ],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "pool": pool_ids,
            "repeated": np.full(len(pool_ids), is_repeated),
            "segments": packed,
        }
    )


def _deserialize_pools(rows: pa.Table) -> np.ndarray:
    tables = [
        np.frombuffer(value.as_buffer(), np.uint8).reshape(_SEGMENT.itemsize, -1).T
        for value in rows["segments"]
    ]
    return np.frombuffer(b"".join(table.tobytes() for table in tables), _SEGMENT)


def _places(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the ``places`` column into parent row indices and segment locations."""
    locations = words.flat_bytes(rows["places"]).view(_SEGMENT_LOCATION)
    return (
        arrays.parent_indices(
            words.byte_lengths(rows["places"]) // _SEGMENT_LOCATION.itemsize
        ),
        locations,
    )


def _build_span_batch(
    texts: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "rank": texts["rank"].take(row_idx),
            "ref": texts["ref"].take(row_idx),
            "start": start,
            "end": end,
        }
    )


def _build_excerpt_batch(
    rows: pa.RecordBatch,
    column: str,
    row_idx: np.ndarray,
    start: np.ndarray,
    shift: np.ndarray,
    sizes: np.ndarray,
    anchor: np.ndarray,
) -> pa.RecordBatch:
    """Build spans at text offset ``start``, with an ``anchor`` and the ``bytes`` at offset ``shift`` in ``column``."""
    data = words.flat_bytes(rows[column])
    offsets = arrays.starts(words.byte_lengths(rows[column]))[row_idx] + shift
    parts = [
        data[arrays.concat_ranges(offsets[chunk], sizes[chunk])]
        for chunk in arrays.bounded_slices(sizes)
    ]
    spans = _build_span_batch(rows, row_idx, start, start + sizes).append_column(
        "anchor", pa.array(anchor)
    )
    return spans.append_column("bytes", arrays.binary(np.concatenate(parts), sizes))


def _match_shard(rows: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, then its unresolved spans.

    Rows whose anchor occurs in no other document in the shard are treated as unmatched and skip the suffix sort.
    """
    starts, ranks, anchors = (
        rows[name].to_numpy() for name in ("start", "rank", "anchor")
    )
    row_idx, shift = arrays.spans(words.byte_lengths(rows["bytes"]) - window + 1)
    is_shared = _find_shared_anchors(anchors, ranks)[0]
    is_duplicate = np.zeros(len(row_idx), bool)
    window_ranks = ranks[row_idx[is_shared[row_idx]]]
    is_duplicate[is_shared[row_idx]] = (
        _min_rank_per_window(rows["bytes"].filter(is_shared), window_ranks, window)
        < window_ranks
    )
    duplicate_starts = starts[row_idx[is_duplicate]] + shift[is_duplicate]
    spans = _build_span_batch(
        rows,
        *_merge_spans(
            row_idx[is_duplicate], duplicate_starts, duplicate_starts + window
        ),
    )
    spans = spans.append_column("anchor", pa.nulls(len(spans), pa.int64()))
    yield spans.append_column("bytes", pa.nulls(len(spans), pa.binary()))

    if "places" in rows.schema.names:
        row_idx, locations = _places(rows)
        window_counts = locations["windows"].astype(np.int64)
        shift = locations["start"] - starts[row_idx]
        anchor = locations["anchor"]
        is_unresolved = arrays.segment_sums(is_duplicate, window_counts) < window_counts
    else:
        window_counts = np.ones_like(row_idx)
        anchor = anchors[row_idx]
        is_unresolved = ~is_duplicate & (
            (anchor == anchors[0]) | (anchor == anchors[-1])
        )
    row_idx = row_idx[is_unresolved]
    shift = shift[is_unresolved]
    yield _build_excerpt_batch(
        rows,
        "bytes",
        row_idx,
        starts[row_idx] + shift,
        shift,
        window_counts[is_unresolved] + window - 1,
        anchor[is_unresolved],
    )


def _min_rank_per_window(
    segments: pa.Array, ranks: np.ndarray, window: int
) -> np.ndarray:
    """For each window, return the minimum rank among identical windows, which are adjacent in the suffix array."""
    # Append two pseudorandom bytes to each segment. Otherwise a run of identical segments would form a long periodic
    # string, which takes many more iterations to suffix sort.
    separators = arrays.binary(
        arrays.splitmix64(np.arange(len(segments))).astype(np.uint16),
        np.full(len(segments), 2),
    )
    text = words.flat_bytes(arrays.concat_binary_columns(segments, separators))
    sizes = words.byte_lengths(segments)
    # Windows that cross a segment boundary belong to no text, so they are not assigned a rank.
    starts = arrays.concat_ranges(arrays.starts(sizes + 2), sizes - window + 1)
    min_ranks = np.full(len(text), np.iinfo(np.int64).max)
    min_ranks[starts] = ranks
    suffix_array = suffixes.build_suffix_array(text)
    group_starts = np.flatnonzero(
        suffixes.build_plcp_array(text, suffix_array)[suffix_array] < window
    )
    min_ranks[suffix_array] = np.repeat(
        np.minimum.reduceat(min_ranks[suffix_array], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_ranks[starts]


def _merge_spans(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort each row's spans and merge those that are adjacent or overlapping."""
    starts = np.sort(row_idx << 32 | start)
    ends = np.sort(row_idx << 32 | end)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
