"""Computation of the fraction of a line segment that lies within a given distance of a set of paths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays
from blockreach.kernels.arrays import Edges

_FIELDS = ("x1", "y1", "x2", "y2", "weight")
_SEGMENT_BYTES = 8 * len(_FIELDS)


def pack(segments: pa.Array) -> pa.Array:
    """Serialize each list of segments to one binary value so Spark copies it in bulk rather than element by element."""
    fields = arrays.read_records(segments)[1]
    sizes = arrays.unnest(segments)[1]
    return arrays.binary(
        np.stack([fields[name] for name in _FIELDS], axis=1, dtype=float),
        _SEGMENT_BYTES * sizes,
    )


def weight_in_reach(paths: pa.Array, segments: pa.Array, distance: float) -> pa.Array:
    """For each row, sum every segment's ``weight`` times the fraction of its length within ``distance`` of the paths.

    Segments must have non-zero length. Rows without segments return 0; all other rows must have paths.
    """
    return packed_weight_in_reach(paths, pack(segments), distance)


def packed_weight_in_reach(
    paths: pa.Array, packed: pa.Array, distance: float
) -> pa.Array:
    """Compute ``weight_in_reach`` for segments serialized by ``pack``."""
    sizes = pc.binary_length(packed).fill_null(0).to_numpy() // _SEGMENT_BYTES
    totals = np.zeros(len(paths))
    nonempty_rows = np.flatnonzero(sizes)
    for batch in arrays.bounded_slices(sizes[nonempty_rows]):
        rows = nonempty_rows[batch]
        (data,) = arrays.concat_binary_runs(
            packed.take(rows).cast(pa.binary()), np.array([len(rows)])
        )
        *coords, weight = (
            np.frombuffer(data.as_buffer()).reshape(-1, len(_FIELDS)).T.copy()
        )
        row_index = arrays.parent_indices(sizes[rows])
        fractions = _fractions_within_distance(
            Edges(row_index, *coords), arrays.read_edges(paths.take(rows)), distance
        )
        totals[rows] = np.bincount(row_index, fractions * weight)
    return pa.array(totals)


def _fractions_within_distance(
    segments: Edges, edges: Edges, distance: float
) -> np.ndarray:
    """Return the fraction of each segment within ``distance`` of the edges in the same row."""
    facing, bearing = _find_facing_edges(segments, edges)
    inside, outside = _classify_by_distance_bounds(
        segments, edges.x1[facing], edges.y1[facing], bearing, distance
    )
    edges = _select_candidate_edges(segments, edges, facing)
    edge_counts = np.bincount(edges.owner)
    first_edge = arrays.starts(edge_counts)
    length = np.hypot(edges.x2 - edges.x1, edges.y2 - edges.y1)
    heading = np.arctan2(edges.y2 - edges.y1, edges.x2 - edges.x1)
    unit_x, unit_y = np.cos(heading), np.sin(heading)

    row, x1, y1, x2, y2 = segments
    fractions = inside.astype(float)
    unresolved = np.flatnonzero(~inside & ~outside)
    for batch in arrays.bounded_slices(edge_counts[row[unresolved]]):
        batch_segments = unresolved[batch]
        local_index, edge_offset = arrays.spans(edge_counts[row[batch_segments]])
        segment = batch_segments[local_index]
        edge = first_edge[row[segment]] + edge_offset
        start = (x1[segment] - edges.x1[edge], y1[segment] - edges.y1[edge])
        delta = (x2[segment] - x1[segment], y2[segment] - y1[segment])
        cos, sin = unit_x[edge], unit_y[edge]
        along, across = zip(
            *((x * cos + y * sin, y * cos - x * sin) for x, y in (start, delta))
        )
        fractions[batch_segments] = _union_length(
            local_index,
            *_stretch_near_edge(along, across, length[edge], distance),
            len(batch_segments),
        )
    return fractions


def _find_facing_edges(segments: Edges, edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of the edge starting at the facing vertex and the bearing towards the segments.

    The facing vertex is the extreme vertex along that bearing. A row's segments are close together, so they share one.
    """
    first_segment, first_edge = (
        arrays.starts(np.bincount(lines.owner)) for lines in (segments, edges)
    )
    bearing = np.arctan2(
        segments.y1[first_segment] - edges.y1[first_edge],
        segments.x1[first_segment] - edges.x1[first_edge],
    )
    projection = (
        edges.x1 * np.cos(bearing)[edges.owner]
        + edges.y1 * np.sin(bearing)[edges.owner]
    )
    extreme_edges = np.flatnonzero(
        projection == np.maximum.reduceat(projection, first_edge)[edges.owner]
    )
    return extreme_edges[arrays.run_start_mask(edges.owner[extreme_edges])], bearing


def _classify_by_distance_bounds(
    segments: Edges, x: np.ndarray, y: np.ndarray, bearing: np.ndarray, distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of segments provably within and provably beyond ``distance``, using bounds from the facing vertex."""
    row, x1, y1, x2, y2 = segments
    x = x[row]
    y = y[row]
    cos = np.cos(bearing)[row]
    sin = np.sin(bearing)[row]
    endpoint_offsets = ((x1 - x, y1 - y), (x2 - x, y2 - y))
    inside = (
        np.maximum(*(dx * dx + dy * dy for dx, dy in endpoint_offsets)) <= distance**2
    )
    return (
        inside,
        np.minimum(*(dx * cos + dy * sin for dx, dy in endpoint_offsets)) > distance,
    )


def _select_candidate_edges(segments: Edges, edges: Edges, facing: np.ndarray) -> Edges:
    """Keep the facing edges and any edge that could be closer than the facing vertex to a segment in its row.

    An edge is pruned if both endpoints project behind that vertex for every point in the segments' bounding box.
    """
    first_segment = arrays.starts(np.bincount(segments.owner))
    max_dot = 0.0
    for axis_fields in (("x1", "x2"), ("y1", "y2")):
        segment_coords, edge_coords = (
            [getattr(lines, name) for name in axis_fields]
            for lines in (segments, edges)
        )
        vertex = edge_coords[0][facing]
        low, high = (
            (ufunc.reduceat(ufunc(*segment_coords), first_segment) - vertex)[
                edges.owner
            ]
            for ufunc in (np.minimum, np.maximum)
        )
        offsets = np.array(edge_coords) - vertex[edges.owner]
        max_dot = max_dot + np.maximum(offsets * low, offsets * high)
    keep_mask = (max_dot > 0).any(axis=0)
    keep_mask[facing] = True
    return Edges(*(values[keep_mask] for values in edges))


def _stretch_near_edge(
    along: tuple, across: tuple, length: np.ndarray, distance: float
) -> tuple[np.ndarray, ...]:
    """Return the fractions (0 to 1) at which a segment enters and exits an edge's buffer, or NaN if its line misses.

    ``along`` and ``across`` give the segment's start and delta in the edge's local frame. The buffer is a rectangle
    with a disk at each end. It is convex, so the three intersection intervals merge into one.
    """
    (a, da), (c, dc) = along, across
    with np.errstate(divide="ignore", invalid="ignore"):
        t_ends = (-a / da, (length - a) / da)
        t_sides = ((-distance - c) / dc, (distance - c) / dc)
        t_enter = np.maximum(np.minimum(*t_ends), np.minimum(*t_sides))
        t_exit = np.minimum(np.maximum(*t_ends), np.maximum(*t_sides))
        misses = ~(t_enter < t_exit)
        t_enter[misses] = t_exit[misses] = np.nan
        segment_length_sq = da * da + dc * dc
        for offset in (a, a - length):
            t_closest = -(offset * da + c * dc) / segment_length_sq
            half_chord = np.sqrt(
                t_closest * t_closest
                - (offset * offset + c * c - distance * distance) / segment_length_sq
            )
            t_enter, t_exit = np.fmin(t_enter, t_closest - half_chord), np.fmax(
                t_exit, t_closest + half_chord
            )
    return np.clip(t_enter, 0, 1), np.clip(t_exit, 0, 1)


def _union_length(
    group: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
) -> np.ndarray:
    """Return the length of the union of each group's intervals, which must lie within [0, 1]."""
    nonempty = high > low
    group = group[nonempty]
    low = low[nonempty] + 2 * group
    high = high[nonempty] + 2 * group
    order = np.argsort(low, kind="stable")
    running_max = np.maximum.accumulate(high[order])
    return np.bincount(
        group,
        running_max - np.maximum(low[order], np.append(0, running_max)[:-1]),
        minlength=count,
    )
