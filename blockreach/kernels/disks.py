"""Compute the boundary arcs of a union of equal-radius disks.

A buffer is approximated by the union of disks sampled along a geometry. Its boundary consists of the arcs that no
other disk covers. Each circle's arcs depend only on its neighbours, so the work can be partitioned by tile, and
geometries with concavities, holes or self-intersections need no special handling.

For a distance of 800 m, disks are at most 80 m apart (up to 1.0 m undershoot), centres snap to a 0.5 m grid
(+/-0.35 m) and arcs are approximated by chords (-0.32 m to +0.64 m). All of these scale with the distance.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays, chords

# Fractions of the buffer distance: disk spacing, snapping grid size and cell size. Each disk contains every centre
# in its cell, so a disk whose boundary is covered by others in that cell is covered entirely.
SPACING = 1 / 10
LATTICE = 1 / 1600
CELL = 0.7

# Angles are fixed-point integers with this many units per full turn.
_FULL_TURN_UNITS = 1 << 40
_INITIAL_CHUNK_SIZE = 24
_Z_ORDER_BITS = 8


class _UncoveredArcs(NamedTuple):
    """Per uncovered arc: its circle index, the circle indices at its endpoints, and its start and sweep angles."""

    circle: np.ndarray
    before: np.ndarray
    after: np.ndarray
    start: np.ndarray
    sweep: np.ndarray


def buffer_paths(paths: pa.Array, distance: float) -> pa.Array:
    """Buffer each row of paths by ``distance`` and return the resulting polygons."""
    row_idx, x1, y1, x2, y2 = arrays.read_edges(paths)
    sample_counts = np.maximum(
        np.ceil(np.hypot(x2 - x1, y2 - y1) / (SPACING * distance)), 1
    ).astype(np.int64)
    edge_idx, sample_idx = arrays.spans(sample_counts)
    grid_size = LATTICE * distance
    fraction = sample_idx / sample_counts[edge_idx]
    x, y = (
        np.rint((a[edge_idx] + (b - a)[edge_idx] * fraction) / grid_size) * grid_size
        for a, b in ((x1, x2), (y1, y2))
    )
    centres = arrays.write_records(row_idx[edge_idx], {"x": x, "y": y}, len(paths))
    return chords.join_arcs(outline_arcs(centres, distance), distance)


def outer_centres(centres: pa.Array, distance: float) -> pa.Array:
    """Deduplicate each list of centres and prune most of those whose disks do not contribute to the union.

    Dense cells are pruned in chunks that double in size, so few centres remain for the final all-pairs comparison.
    """
    group, coords = arrays.read_records(centres)
    z_key = _z_order_key(coords["x"], coords["y"], CELL * distance)
    order = np.lexsort((coords["y"], coords["x"], z_key, group))
    order = order[
        arrays.run_start_mask(group[order], coords["x"][order], coords["y"][order])
    ]
    group = group[order]
    x = coords["x"][order]
    y = coords["y"][order]
    cell_id = (
        np.cumsum(arrays.run_start_mask(group, z_key[order] >> 2 * _Z_ORDER_BITS)) - 1
    )

    keep_mask = np.ones(len(x), bool)
    chunk_size = _INITIAL_CHUNK_SIZE
    active = np.flatnonzero(np.bincount(cell_id)[cell_id] > chunk_size)
    while len(active):
        cell_counts = np.bincount(cell_id[active])
        first = np.arange(len(active)) - arrays.spans(cell_counts)[1] % chunk_size
        last = np.minimum(first + chunk_size, np.cumsum(cell_counts)[cell_id[active]])
        keep_mask[active] = False
        keep_mask[
            active[
                _find_uncovered_arcs(
                    x[active], y[active], first[:, None], last[:, None], distance
                ).circle
            ]
        ] = True
        active = active[keep_mask[active] & (cell_counts[cell_id[active]] > chunk_size)]
        chunk_size = 2 * chunk_size
    return arrays.write_records(
        group[keep_mask], {"x": x[keep_mask], "y": y[keep_mask]}, len(centres)
    )


def outline_arcs(centres: pa.Array, distance: float) -> pa.Array:
    """Return the boundary arcs of the disk union for each list of centres, as input for ``chords.join_arcs``."""
    radius = chords.AREA_CORRECTION_FACTOR * distance
    group, coords = arrays.read_records(outer_centres(centres, distance))
    # Complex numbers sort by their real part first, so this key orders by group and vertical strip, then by y.
    sort_key = group * 2.0**32 + np.floor(coords["x"] / (2 * radius)) + 1j * coords["y"]
    order = np.argsort(sort_key, kind="stable")
    group, x, y, sort_key = (
        group[order],
        coords["x"][order],
        coords["y"][order],
        sort_key[order],
    )
    first, last = (
        np.column_stack(
            [
                np.searchsorted(sort_key, sort_key + strip + 2j * radius * sign)
                for strip in (-1, 0, 1)
            ]
        )
        for sign in (-1, 1)
    )
    uncovered = _find_uncovered_arcs(x, y, first, last, radius)

    # An endpoint ID is a hash of the two circles that intersect there, so it is consistent across tasks.
    circle_hash = arrays.splitmix64(
        arrays.splitmix64(x + 0.0) ^ (y + 0.0).view(np.int64)
    )
    arcs = {
        "x": x[uncovered.circle],
        "y": y[uncovered.circle],
        "start": uncovered.start * (math.tau / _FULL_TURN_UNITS),
        "sweep": uncovered.sweep * (math.tau / _FULL_TURN_UNITS),
        "head": arrays.splitmix64(circle_hash[uncovered.before])
        ^ circle_hash[uncovered.circle],
        "tail": arrays.splitmix64(circle_hash[uncovered.circle])
        ^ circle_hash[uncovered.after],
    }
    return arrays.write_records(group[uncovered.circle], arcs, len(centres))


def _z_order_key(x: np.ndarray, y: np.ndarray, cell: float) -> np.ndarray:
    """Return a sort key with the grid cell in the high bits and the Z-order position within it in the low bits."""
    column, row = (
        np.floor(axis / cell * 2**_Z_ORDER_BITS).astype(np.int64) for axis in (x, y)
    )
    key = (((column >> _Z_ORDER_BITS) << 24) + (row >> _Z_ORDER_BITS)) << (
        2 * _Z_ORDER_BITS
    )
    for bit in range(_Z_ORDER_BITS):
        key += ((column >> bit & 1) + 2 * (row >> bit & 1)) << (2 * bit)
    return key


def _find_uncovered_arcs(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, radius: float
) -> _UncoveredArcs:
    """Return uncovered arcs sorted by circle, given a row of candidate neighbour index ranges for each circle."""
    arc_batches = []
    has_neighbour = np.zeros(len(x), bool)
    for batch in arrays.bounded_slices((last - first).sum(axis=1)):
        range_idx, offset = arrays.spans((last[batch] - first[batch]).ravel())
        circle = batch.start + range_idx // first.shape[1]
        neighbour = first[batch].ravel()[range_idx] + offset
        dx = x[neighbour] - x[circle]
        dy = y[neighbour] - y[circle]
        distance_ratio = np.sqrt(dx * dx + dy * dy) / (2 * radius)
        intersects = (distance_ratio > 0) & (distance_ratio < 1)
        has_neighbour[circle[intersects]] = True
        bearing, half_angle = np.arctan2(dy[intersects], dx[intersects]), np.arccos(
            distance_ratio[intersects]
        )
        start, sweep = (
            (angle * (_FULL_TURN_UNITS / math.tau)).astype(np.int64)
            for angle in (bearing - half_angle, 2 * half_angle)
        )
        arc_batches.append(
            _find_coverage_gaps(
                circle[intersects],
                neighbour[intersects],
                start % _FULL_TURN_UNITS,
                sweep,
            )
        )
    isolated = np.flatnonzero(~has_neighbour)
    arc_batches.append(
        _UncoveredArcs(
            isolated,
            isolated,
            isolated,
            np.zeros_like(isolated),
            np.full_like(isolated, _FULL_TURN_UNITS),
        )
    )
    columns = np.concatenate(arc_batches, axis=1)
    return _UncoveredArcs(*columns[:, np.argsort(columns[0], kind="stable")])


def _find_coverage_gaps(
    circle: np.ndarray, neighbour: np.ndarray, start: np.ndarray, sweep: np.ndarray
) -> _UncoveredArcs:
    """Return the gaps between angular intervals covered by ``neighbour`` disks. ``circle`` must be sorted ascending.

    Each circle's angles are offset into a disjoint range, so one sort and one running maximum handle all circles.
    """
    rank = np.cumsum(arrays.run_start_mask(circle)) - 1
    start = start + rank * 4 * _FULL_TURN_UNITS
    order = np.argsort(start, kind="stable")
    neighbour, start, end = neighbour[order], start[order], (start + sweep)[order]
    max_end = np.maximum.accumulate(end)
    max_end_neighbour = neighbour[
        np.maximum.accumulate(np.where(end == max_end, np.arange(len(end)), 0))
    ]

    # A circle's last intervals may wrap past a full turn and overlap its first ones.
    last_idx = (np.cumsum(np.bincount(rank)) - 1)[rank]
    wrapped_end = max_end[last_idx] - _FULL_TURN_UNITS
    previous_end = np.append(-2 * _FULL_TURN_UNITS, max_end)[:-1]
    gap_start = np.maximum(wrapped_end, previous_end)
    gap = np.flatnonzero(start > gap_start)
    before = max_end_neighbour[
        np.where(wrapped_end[gap] > previous_end[gap], last_idx[gap], gap - 1)
    ]
    return _UncoveredArcs(
        circle[gap],
        before,
        neighbour[gap],
        gap_start[gap] % _FULL_TURN_UNITS,
        start[gap] - gap_start[gap],
    )
