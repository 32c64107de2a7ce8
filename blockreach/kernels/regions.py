"""Greedy merging of neighbouring areas within one tile."""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays

AREA_FIELDS = ("region", "size", "first", "second")

# Added to every squared score difference so that smaller areas merge first when scores are equal.
_SIZE_PENALTY = 0.25


def merge_areas(links: pa.Array, target: float) -> pa.Array:
    """Merge the areas in each list of links, returning each merged ``region`` and its destination region (``into``).

    A link holds two adjacent regions, ``a`` and ``b``, each with a ``size`` and mean scores ``first`` and ``second``.
    """
    row, fields = arrays.read_records(links)
    endpoints = [
        zip(*(fields[f"{side}_{name}"].tolist() for name in AREA_FIELDS))
        for side in "ab"
    ]
    pairs_by_tile = defaultdict(list)
    for tile, a, b in zip(row.tolist(), *endpoints):
        pairs_by_tile[tile].append((a, b))
    merges = [
        (tile, *merge)
        for tile, pairs in pairs_by_tile.items()
        for merge in _merge_similar_neighbours(pairs, target).items()
    ]
    output_row, region, merged_into = np.array(merges, np.int64).reshape(-1, 3).T
    return arrays.write_records(
        output_row, {"region": region, "into": merged_into}, len(links)
    )


def _merge_similar_neighbours(pairs: list[tuple], target: float) -> dict[int, int]:
    """Greedily merge the most similar neighbours by Ward's criterion and map each merged region to its root.

    A pair is eligible if either size is below ``0.75 * target`` and the combined size is at most ``1.5 * target``.
    """
    areas = {}
    neighbours = defaultdict(set)
    parents = {}
    heap = []

    def push_candidate(a: int, b: int) -> None:
        (size_a, scores_a), (size_b, scores_b) = areas[a], areas[b]
        if min(size_a, size_b) < 0.75 * target and size_a + size_b <= 1.5 * target:
            cost = (
                size_a
                * size_b
                / (size_a + size_b)
                * (abs(scores_a - scores_b) ** 2 + _SIZE_PENALTY)
            )
            heapq.heappush(heap, (cost, min(a, b), max(a, b), size_a + size_b))

    for a, b in pairs:
        for (region, size, first_score, second_score), other in ((a, b), (b, a)):
            areas[region] = (size, complex(first_score, second_score))
            neighbours[region].add(other[0])
        push_candidate(a[0], b[0])
    while heap:
        _, a, b, size = heapq.heappop(heap)
        if a in areas and b in areas and areas[a][0] + areas[b][0] == size:
            areas[a] = (
                size,
                sum(weight * scores for weight, scores in (areas[a], areas.pop(b)))
                / size,
            )
            parents[b] = a
            neighbours[a] = (neighbours[a] | neighbours.pop(b)) - {a, b}
            for other in neighbours[a]:
                neighbours[other] = neighbours[other] - {b} | {a}
                push_candidate(a, other)
    for region in reversed(parents):
        parents[region] = parents.get(parents[region], parents[region])
    return parents
