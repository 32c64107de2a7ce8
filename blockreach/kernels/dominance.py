"""Compute the k-skyband of a bounded group of points: those dominated by fewer than k others."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays


def skyband(bundles: pa.Array, depth: int) -> pa.Array:
    """Drop the points in each list that at least ``depth`` others equal or exceed in both ``x`` and ``y``."""
    records, sizes = arrays.unnest(bundles)
    parents = arrays.parent_indices(sizes)
    x = records.field("x").to_numpy()
    y = records.field("y").to_numpy()
    keep_mask = np.zeros(len(parents), bool)
    for indices in np.split(np.lexsort((-y, -x, parents)), np.cumsum(sizes)):
        top_y_heap: list[float] = []
        for index, y_value in zip(indices.tolist(), y[indices].tolist()):
            if len(top_y_heap) < depth or y_value > top_y_heap[0]:
                (heapq.heappush if len(top_y_heap) < depth else heapq.heapreplace)(
                    top_y_heap, y_value
                )
                keep_mask[index] = True
    return arrays.nest(
        records.filter(keep_mask), np.bincount(parents[keep_mask], minlength=len(sizes))
    )
