"""Minimum-vertex ring simplification using a shortest path over valid shortcuts (Imai and Iri, 1988)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays

_MIN_EDGES = 3


def simplify_rings(rings: pa.Array, tolerance: float) -> pa.Array:
    """Simplify closed rings so that each dropped vertex is within ``tolerance`` of the edge that replaces it."""
    x, y, sizes, shape_sizes = arrays.read_parts(rings)
    keep_mask = np.ones(len(x), bool)
    offsets = np.append(0, np.cumsum(sizes))
    for batch in arrays.bounded_slices(sizes):
        vertices = slice(offsets[batch.start], offsets[batch.stop])
        keep_mask[vertices] = _find_min_vertex_rings(
            x[vertices], y[vertices], sizes[batch], tolerance
        )
    simplified_sizes = np.bincount(
        arrays.parent_indices(sizes)[keep_mask], minlength=len(sizes)
    )
    return arrays.write_parts(
        arrays.Parts(x[keep_mask], y[keep_mask], simplified_sizes, shape_sizes)
    )


def _find_min_vertex_rings(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of vertices to keep, found by breadth-first search from each ring's first vertex.

    A search state is a vertex and the number of edges traversed, capped at three.
    """
    num_vertices = len(x)
    ring, position = arrays.spans(sizes)
    start, end = _find_rays_within_tolerance(
        x, y, sizes[ring] - 1 - position, 1, tolerance
    )
    back_end, back_start = _find_rays_within_tolerance(x, y, position, -1, tolerance)
    start, end = np.divmod(
        np.intersect1d(
            start * num_vertices + end, back_start * num_vertices + back_end, True
        ),
        num_vertices,
    )
    degree = np.bincount(start, minlength=num_vertices)
    first_shortcut = arrays.starts(degree)

    predecessor = np.full((_MIN_EDGES + 1) * num_vertices, -1)
    frontier = arrays.starts(sizes)
    while len(frontier):
        frontier_index, offset = arrays.spans(degree[frontier % num_vertices])
        source = frontier[frontier_index]
        target = (
            np.minimum(source // num_vertices + 1, _MIN_EDGES) * num_vertices
            + end[first_shortcut[source % num_vertices] + offset]
        )
        unvisited = predecessor[target] < 0
        frontier, first_index = np.unique(target[unvisited], return_index=True)
        predecessor[frontier] = source[unvisited][first_index]

    keep_mask = sizes[ring] <= _MIN_EDGES
    state = _MIN_EDGES * num_vertices + (np.cumsum(sizes) - 1)[sizes > _MIN_EDGES]
    while len(state):
        keep_mask[state % num_vertices] = True
        state = predecessor[state]
        state = state[state >= 0]
    return keep_mask


def _find_rays_within_tolerance(
    x: np.ndarray,
    y: np.ndarray,
    max_steps: np.ndarray,
    direction: int,
    tolerance: float,
) -> np.ndarray:
    """Find vertex pairs whose ray, from first through second, passes within ``tolerance`` of all vertices in between.

    Each vertex scans up to ``max_steps`` along the ring, narrowing a wedge of valid directions until it is empty.
    """
    active, step = np.flatnonzero(max_steps > 0), 1
    axis = np.zeros(len(active))
    low = np.full(len(active), -np.inf)
    high = np.full(len(active), np.inf)
    pairs = [np.empty((2, 0), np.int64)]
    while len(active):
        target = active + direction * step
        dx = x[target] - x[active]
        dy = y[target] - y[active]
        distance = np.hypot(dx, dy)
        angle = np.arctan2(dy, dx)
        unconstrained = np.isinf(low)
        axis = np.where(unconstrained, angle, axis)
        relative_angle = (angle - axis + math.pi) % math.tau - math.pi
        pairs.append(
            np.stack([active, target])[
                :,
                unconstrained
                | ((distance > 0) & (low <= relative_angle) & (relative_angle <= high)),
            ]
        )
        half_angle = np.where(
            distance > tolerance,
            np.arcsin(tolerance / np.maximum(distance, tolerance)),
            np.inf,
        )
        low = np.maximum(low, relative_angle - half_angle)
        high = np.minimum(high, relative_angle + half_angle)
        still_active = (low <= high) & (max_steps[active] > step)
        active = active[still_active]
        axis = axis[still_active]
        low = low[still_active]
        high = high[still_active]
        step = step + 1
    return np.concatenate(pairs, axis=1)
