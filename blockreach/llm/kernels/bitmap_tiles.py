"""Word shingle sets and bitmap-filtered set comparison within a bounded tile.

A set is a sorted array of 64-bit shingle hashes. Its signature flips one bit per shingle, so each bit that differs
between two signatures implies a shingle present in only one of the sets (Sandes, Teodoro and Melo, 2020). This gives
an upper bound on their overlap, and only pairs that pass the bound are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.llm.kernels import words

# Signature bits per shingle of the tile's largest build-side set; enough that few differences cancel out.
_BITS_PER_SHINGLE = 8


def shingle_sets(
    texts: pa.Array, shingle_words: int, below: int | None = None
) -> pa.Array:
    """Return each text's full set ``size`` and sorted ``shingles``, keeping only hashes less than ``below`` if given.

    Only ASCII letters are lowercased. A text shorter than a shingle yields one, and a text without words yields none.
    """
    results = []
    for chunk in words.iter_chunks(texts):
        shingles, sizes = _deduplicate_shingles(*_shingles(texts[chunk], shingle_words))
        mask = np.ones(len(shingles), bool) if below is None else shingles < below
        shingle_lists = arrays.nest(
            pa.array(shingles[mask]), arrays.segment_sums(mask, sizes)
        )
        results.append(
            pa.StructArray.from_arrays(
                [pa.array(sizes), shingle_lists], ["size", "shingles"]
            )
        )
    return pa.concat_arrays(results)


def tile_links(tiles: pa.Array, percent: int, spanning: bool) -> pa.Array:
    """Return the edges among each tile's members as ``source``, ``target``, ``overlap`` and ``union``.

    Each member has a ``node`` id, its known ``component``, its ``size``, its potentially shared ``shingles`` and role
    flags: members with ``probes`` set are compared with all ``resident`` (build-side) members. With ``spanning``, pairs
    that are already connected are skipped, so a near-duplicate cluster costs about one intersection per member.
    """
    members, counts = arrays.unnest(tiles)
    columns = dict(zip(members.type.names, members.flatten()))
    shingles, lengths = arrays.unnest(columns.pop("shingles"))
    fields = {
        name: column.to_numpy(zero_copy_only=False) for name, column in columns.items()
    }
    fields |= {"start": arrays.starts(lengths), "length": lengths}
    shingles, edges = shingles.to_numpy(), []
    for row, (start, count) in enumerate(zip(arrays.starts(counts), counts)):
        tile = Tile(
            shingles,
            percent,
            **{name: values[start : start + count] for name, values in fields.items()},
        )
        edges += [(row, *edge) for edge in tile.links(spanning)]
    tile_idx, *values = np.array(edges, np.int64).reshape(-1, 5).T.copy()
    return arrays.write_records(
        tile_idx,
        dict(zip(("source", "target", "overlap", "union"), values)),
        len(tiles),
    )


def compute_signatures(
    shingles: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Compute a bitmap signature of ``width`` 64-bit words for each set in the flattened ``shingles`` array."""
    bitmaps = np.zeros(len(lengths) * width, np.uint64)
    bit_masks = np.uint64(1) << (shingles & 63).astype(np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        arrays.parent_indices(lengths) * width + (shingles >> 6) % width,
        bit_masks,
    )
    return bitmaps.reshape(-1, width)


class Tile:
    """Build-side (``resident``) sets from one size band, together with the sets that probe them."""

    def __init__(
        self, shingles: np.ndarray, percent: int, **members: np.ndarray
    ) -> None:
        self._shingles, self._percent = shingles, percent
        self._node = members["node"]
        self._size = members["size"]
        self._start = members["start"]
        self._length = members["length"]
        self._probes = members["probes"]
        self._resident = members["resident"]
        self._component = members["component"].copy()
        width = (
            self._length[self._resident].max(initial=0) * _BITS_PER_SHINGLE // 64 + 1
        )
        self._signatures = compute_signatures(
            shingles[arrays.concat_ranges(self._start, self._length)],
            self._length,
            width,
        )

    def links(self, spanning: bool) -> Iterator[tuple[int, int, int, int]]:
        """Yield each edge's nodes, overlap and union, verifying the likeliest candidates first in growing batches."""
        build_side = np.flatnonzero(self._resident)
        component = self._component
        for probe in np.flatnonzero(self._probes):
            targets = (
                build_side[build_side < probe] if self._resident[probe] else build_side
            )
            pending = self.candidates(
                probe, targets[component[targets] != component[probe]]
            )
            batch_size = 1
            while len(pending):
                batch, pending = np.split(
                    pending, [batch_size if spanning else len(pending)]
                )
                overlaps = self.overlaps(probe, batch)
                is_match = self._surplus(overlaps, probe, batch) >= 0
                for target, overlap in zip(batch[is_match], overlaps[is_match]):
                    if component[target] != component[probe]:
                        union = self._size[probe] + self._size[target] - overlap
                        yield self._node[probe], self._node[target], overlap, union
                        if spanning:
                            component[component == component[probe]] = component[target]
                pending = pending[component[pending] != component[probe]]
                batch_size = 4 * batch_size

    def candidates(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the targets that pass the length and bitmap filters, in descending order of their bound."""
        targets = targets[
            self._surplus(
                np.minimum(self._length[targets], self._length[probe]), probe, targets
            )
            >= 0
        ]
        if not len(targets):
            return targets
        hamming_dist = np.bitwise_count(
            self._signatures[targets] ^ self._signatures[probe]
        ).sum(axis=1, dtype=np.int64)
        margins = self._surplus(
            (self._length[targets] + self._length[probe] - hamming_dist) // 2,
            probe,
            targets,
        )
        return targets[
            np.argsort(-margins, kind="stable")[: np.count_nonzero(margins >= 0)]
        ]

    def overlaps(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the exact intersection size between the probe and each target."""
        probe_set = self._shingles[
            self._start[probe] : self._start[probe] + self._length[probe]
        ]
        target_sets = self._shingles[
            arrays.concat_ranges(self._start[targets], self._length[targets])
        ]
        return arrays.segment_sums(
            probe_set.take(np.searchsorted(probe_set, target_sets), mode="clip")
            == target_sets,
            self._length[targets],
        )

    def _surplus(
        self, overlaps: np.ndarray, probe: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return a margin that is non-negative where the overlap meets the similarity threshold."""
        return 100 * overlaps - self._percent * (
            self._size[probe] + self._size[targets] - overlaps
        )


def _shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the shingle count per text."""
    vocabulary, token_ids, counts = words.split(pc.ascii_lower(texts))
    # Zero-pad short texts to the length of one shingle.
    padded_counts = np.where(counts > 0, np.maximum(counts, shingle_words), 0)
    token_hashes = np.zeros(padded_counts.sum() + shingle_words, np.int64)
    token_hashes[arrays.concat_ranges(arrays.starts(padded_counts), counts)] = (
        words.hash_values(vocabulary)[token_ids]
    )
    hashes = np.zeros(padded_counts.sum(), np.int64)
    for offset in range(shingle_words):
        hashes = arrays.splitmix64(hashes ^ token_hashes[offset : offset + len(hashes)])
    sizes = np.maximum(padded_counts - shingle_words + 1, 0)
    return hashes[arrays.concat_ranges(arrays.starts(padded_counts), sizes)], sizes


def _deduplicate_shingles(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = arrays.starts(sizes)
    for start, end in zip(starts.tolist(), np.cumsum(sizes).tolist()):
        shingles[start:end].sort()
    is_first = arrays.run_start_mask(shingles)
    is_first[starts[sizes > 0]] = True
    return shingles[is_first], arrays.segment_sums(is_first, sizes)
