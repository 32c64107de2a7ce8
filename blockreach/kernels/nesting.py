"""Classification of a polygon's rings as shells or holes, regardless of ring order and winding direction."""

from __future__ import annotations

import numpy as np

from blockreach.kernels import arrays

# Point-on-ring tolerance, relative to coordinate magnitude. Equivalent to 1e-7 m in projected coordinates.
_EPSILON = 1e-13


def find_enclosing_shells(rings: list[np.ndarray]) -> np.ndarray:
    """Return the index of each hole's innermost enclosing shell. Shells, including those in holes, map to themselves.

    A hole is a ring fully contained in an odd number of other rings. Containment allows touching boundaries but not
    partial overlap. If two rings coincide, the later one is treated as inside the earlier one.
    """
    tolerance = _EPSILON * max(np.abs(ring).max(initial=0) for ring in rings)
    bboxes = np.array(
        [np.hstack([-ring, ring]).max(axis=0, initial=-np.inf) for ring in rings]
    )
    points = [ring @ [1, 1j] for ring in rings]
    covered_by = []
    for ring, bbox in enumerate(bboxes):
        candidates = (
            np.flatnonzero((bboxes + tolerance >= bbox).all(axis=1))
            if len(points[ring])
            else []
        )
        covered_by.append(
            [
                other
                for other in candidates
                if other != ring and encloses(points[other], points[ring], tolerance)
            ]
        )
    ancestors = [
        [other for other in covering if other < ring or ring not in covered_by[other]]
        for ring, covering in enumerate(covered_by)
    ]

    depth = [len(others) for others in ancestors]
    shell_index = np.arange(len(rings))
    for ring in np.flatnonzero(np.remainder(depth, 2)):
        shells = (other for other in ancestors[ring] if depth[other] % 2 == 0)
        shell_index[ring] = max(shells, key=depth.__getitem__, default=ring)
    return shell_index


def encloses(outer: np.ndarray, inner: np.ndarray, tolerance: float) -> bool:
    """Return whether every point of the inner ring is inside or on the outer ring. Vertices are complex numbers.

    The inner ring is split at each intersection with the outer ring. The resulting segments cannot cross the boundary,
    so testing one point per segment is sufficient.
    """
    closed = np.append(inner, inner[0])
    for edge_slice in arrays.bounded_slices(np.full(len(inner), len(outer))):
        path = closed[edge_slice.start : edge_slice.stop + 1]
        vertex_indices = np.arange(len(path))
        splits = np.union1d(vertex_indices, _find_intersections(path, outer, tolerance))
        sample_points = np.append(
            path, np.interp((splits[:-1] + splits[1:]) / 2, vertex_indices, path)
        )
        batches = arrays.bounded_slices(np.full(len(sample_points), len(outer)))
        if not all(
            _covers(outer, sample_points[batch], tolerance).all() for batch in batches
        ):
            return False
    return True


def _find_intersections(
    path: np.ndarray, ring: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return positions where the ring crosses or touches the path, as edge index plus fraction along that edge."""
    edge_vectors = np.diff(path)
    # Transform to each edge's local frame: the real axis runs along the edge and the imaginary axis points left.
    local = (ring - path[:-1, None]) * edge_vectors.conj()[:, None]
    local.imag[np.abs(local.imag) <= tolerance * np.abs(edge_vectors)[:, None]] = 0
    next_local = np.roll(local, -1, axis=1)
    edge, vertex = np.nonzero(np.sign(local.imag) != np.sign(next_local.imag))
    start = local[edge, vertex]
    end = next_local[edge, vertex]
    fraction = (
        start.real + (end - start).real * start.imag / (start - end).imag
    ) / np.abs(edge_vectors[edge]) ** 2
    return (edge + fraction)[(fraction > 0) & (fraction < 1)]


def _covers(ring: np.ndarray, points: np.ndarray, tolerance: float) -> np.ndarray:
    """Return whether each point is inside the ring by the even-odd rule, or within ``tolerance`` of its boundary."""
    start = ring - points[:, None]
    edge_vectors = np.roll(ring, -1) - ring
    end = np.roll(start, -1, axis=1)
    crosses_ray = ((start.imag > 0) != (end.imag > 0)) & (
        ((start.conj() * end).imag > 0) == (end.imag > 0)
    )
    fraction = (
        -(start * edge_vectors.conj()).real
        / np.maximum(np.abs(edge_vectors) ** 2, 1e-300)
    ).clip(0, 1)
    return (crosses_ray.sum(axis=1) % 2 == 1) | (
        np.abs(start + fraction * edge_vectors).min(axis=1) <= tolerance
    )
