"""Join circular arcs into polygons, approximating each arc with short chords.

An arc runs anticlockwise around ``x``, ``y`` from the angle ``start`` through ``sweep``. ``head`` and ``tail`` are its
endpoint ids: an arc's ``tail`` equals the ``head`` of the next arc.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays
from blockreach.kernels.arrays import Parts

_CHORD_ANGLE = math.tau / 64
# Scale the radius up slightly so that the inscribed polygon has the same area as the true disk.
AREA_CORRECTION_FACTOR = math.sqrt(_CHORD_ANGLE / math.sin(_CHORD_ANGLE))


def join_arcs(arcs: pa.Array, distance: float) -> pa.Array:
    """Join each complete list of arcs into a struct of ``parts``, ``bbox`` and ``area``, or null if the list is empty.

    Rings are closed. Exterior rings run clockwise and holes anticlockwise.
    """
    radius = AREA_CORRECTION_FACTOR * distance
    group, arc = arrays.read_records(arcs)
    arc_order, arcs_per_ring = _decompose_cycles(_find_predecessors(group, arc, radius))
    chords_per_arc = np.ceil(arc["sweep"][arc_order] / _CHORD_ANGLE).astype(np.int64)
    arc_pos, step = arrays.spans(chords_per_arc)
    arc_idx = arc_order[arc_pos]
    angle = arc["start"][arc_idx] + arc["sweep"][arc_idx] * (
        1 - step / chords_per_arc[arc_pos]
    )
    x = arc["x"][arc_idx] + radius * np.cos(angle)
    y = arc["y"][arc_idx] + radius * np.sin(angle)

    ring_sizes = np.bincount(
        arrays.parent_indices(arcs_per_ring), chords_per_arc
    ).astype(np.int64)
    closed_coords = (
        np.insert(axis, np.cumsum(ring_sizes), axis[arrays.starts(ring_sizes)])
        for axis in (x, y)
    )
    rings = Parts(
        *closed_coords,
        ring_sizes + 1,
        np.bincount(
            group[arc_order[arrays.starts(arcs_per_ring)]], minlength=len(arcs)
        ),
    )
    fields = {
        "parts": arrays.write_parts(rings),
        "bbox": _bounds(rings),
        "area": _ring_areas(rings),
    }
    return pa.StructArray.from_arrays(
        fields.values(), fields, mask=pa.array(rings.shape_sizes == 0)
    )


def _find_predecessors(
    group: np.ndarray, arc: dict[str, np.ndarray], radius: float
) -> np.ndarray:
    """Return the index of each arc's predecessor: the arc whose ``tail`` matches its ``head``.

    Where three circles intersect at one point, an endpoint may be unmatched; these are paired from west to east.
    """
    head = arc["head"] + group
    tail = arc["tail"] + group
    orders = []
    for keys, other_keys, angle in (
        (head, tail, arc["start"]),
        (tail, head, arc["start"] + arc["sweep"]),
    ):
        unmatched = ~np.isin(keys, other_keys)
        orders.append(
            np.lexsort(
                (
                    keys,
                    unmatched * (arc["x"] + radius * np.cos(angle)),
                    unmatched,
                    group,
                )
            )
        )
    by_head, by_tail = orders
    predecessors = np.empty(len(group), np.int64)
    predecessors[by_head] = by_tail
    return predecessors


def _decompose_cycles(permutation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose a permutation into cycles, returning the indices in traversal order and the length of each cycle."""
    next_index = permutation.tolist()
    visit_order = []
    lengths = []
    for index in range(len(next_index)):
        cycle_start = len(visit_order)
        while next_index[index] >= 0:
            visit_order.append(index)
            next_index[index], index = -1, next_index[index]
        if len(visit_order) > cycle_start:
            lengths.append(len(visit_order) - cycle_start)
    return np.array(visit_order, np.int64), np.array(lengths, np.int64)


def _bounds(rings: Parts) -> pa.Array:
    non_empty = rings.shape_sizes > 0
    first_vertex = arrays.starts(rings.part_sizes)[
        arrays.starts(rings.shape_sizes)[non_empty]
    ]
    bounds = np.zeros((4, len(non_empty)))
    bounds[:, non_empty] = [
        ufunc.reduceat(axis, first_vertex)
        for ufunc in (np.minimum, np.maximum)
        for axis in rings[:2]
    ]
    return pa.StructArray.from_arrays(list(bounds), ["xmin", "ymin", "xmax", "ymax"])


def _ring_areas(rings: Parts) -> np.ndarray:
    """Sum the signed ring areas of each shape using the shoelace formula.

    Coordinates are relative to each ring's first vertex, so the cross terms between consecutive rings are zero.
    """
    first_vertex = np.repeat(arrays.starts(rings.part_sizes), rings.part_sizes)
    dx = rings.x - rings.x[first_vertex]
    dy = rings.y - rings.y[first_vertex]
    shape_idx = np.repeat(arrays.parent_indices(rings.shape_sizes), rings.part_sizes)
    return (
        np.bincount(
            shape_idx[1:],
            dx[1:] * dy[:-1] - dx[:-1] * dy[1:],
            minlength=len(rings.shape_sizes),
        )
        / 2
    )
