"""Row-wise intersection tests between buffer polygons and their paired geometries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays, disks
from blockreach.kernels.arrays import Edges


def buffer_touches(
    paths: pa.Array, chains: pa.Array, solid: pa.Array, distance: float
) -> pa.Array:
    """Buffer each path by ``distance`` and apply ``touches`` to the resulting polygons."""
    return touches(
        disks.buffer_paths(paths, distance=distance).field("parts"), chains, solid
    )


def touches(polygons: pa.Array, chains: pa.Array, solid: pa.Array) -> pa.Array:
    """Return whether each row's polygon intersects its chains, including their interior where ``solid`` is true."""
    outlines = arrays.read_edges(polygons, close=True)
    edges = arrays.read_edges(chains)
    num_rows = len(polygons)
    intersects = _intersects_outline(edges, outlines, num_rows)
    may_enclose = solid.to_numpy(zero_copy_only=False) & ~intersects
    return pa.array(
        intersects
        | _intersects_outline(
            _take(outlines, may_enclose[outlines.owner]), edges, num_rows
        )
    )


def _intersects_outline(edges: Edges, outlines: Edges, num_rows: int) -> np.ndarray:
    """Return, for each row, whether any of its edges intersects its outline or starts inside it."""
    sizes = np.bincount(outlines.owner, minlength=num_rows)
    intersects = np.zeros(num_rows, bool)
    for batch_slice in arrays.bounded_slices(sizes[edges.owner]):
        batch = _take(edges, batch_slice)
        edge_idx = arrays.parent_indices(sizes[batch.owner])
        e = _take(batch, edge_idx)
        f = _take(
            outlines,
            arrays.concat_ranges(arrays.starts(sizes)[batch.owner], sizes[batch.owner]),
        )
        crosses_ray = ((f.y1 > e.y1) != (f.y2 > e.y1)) & (
            (_orientation(f, e.x1, e.y1) > 0) == (f.y2 > e.y1)
        )
        intersects[
            batch.owner[
                np.bincount(edge_idx[crosses_ray], minlength=len(batch.owner)) % 2 == 1
            ]
        ] = True
        intersects[e.owner[_straddles(e, f) & _straddles(f, e)]] = True
    return intersects


def _straddles(e: Edges, f: Edges) -> np.ndarray:
    """Return whether ``e`` intersects the line through ``f`` and is not entirely west or south of ``f``.

    Two edges intersect if each straddles the other.
    """
    reaches_x = np.maximum(e.x1, e.x2) >= np.minimum(f.x1, f.x2)
    reaches_y = np.maximum(e.y1, e.y2) >= np.minimum(f.y1, f.y2)
    return (
        reaches_x
        & reaches_y
        & (_orientation(f, e.x1, e.y1) * _orientation(f, e.x2, e.y2) <= 0)
    )


def _orientation(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (edges.x2 - edges.x1) * (y - edges.y1) - (edges.y2 - edges.y1) * (
        x - edges.x1
    )


def _take(edges: Edges, indexer: np.ndarray | slice) -> Edges:
    return Edges(*(values[indexer] for values in edges))
