"""Decomposition of polygon interiors into disjoint trapezoids, using the even-odd rule."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays


def trapezoids(rings: pa.Array) -> pa.Array:
    """Decompose each polygon into trapezoids spanning ``y0`` to ``y1``, with the left and right x at both y values."""
    return arrays.write_records(*_decompose_rings(rings), len(rings))


def ground_area(rings: pa.Array) -> pa.Array:
    """Compute each polygon's even-odd area. Rings may intersect, be nested or have any winding order."""
    owner, coords = _decompose_rings(rings)
    base_sums = (coords["right0"] - coords["left0"]) + (
        coords["right1"] - coords["left1"]
    )
    return pa.array(
        np.bincount(
            owner, base_sums * (coords["y1"] - coords["y0"]) / 2, minlength=len(rings)
        ),
        pa.float64(),
    )


def _decompose_rings(rings: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split polygons into horizontal slabs at every vertex and edge intersection.

    Edges keep their left-to-right order within a slab, so consecutive pairs form trapezoids.
    """
    edges = arrays.read_edges(rings, close=True)
    # Complex numbers sort by real part first, which gives a composite sort key of (polygon, y).
    bottom = edges.owner + 1j * np.minimum(edges.y1, edges.y2)
    order = np.argsort(bottom, kind="stable")
    order = order[edges.y1[order] != edges.y2[order]]
    owner, x1, y1, x2, y2 = (column[order] for column in edges)
    bottom = bottom[order]
    top = owner + 1j * np.maximum(y1, y2)

    def interpolate_x(edge: np.ndarray, y: np.ndarray) -> np.ndarray:
        return x1[edge] + (x2[edge] - x1[edge]) * (
            (y - y1[edge]) / (y2[edge] - y1[edge])
        )

    a, offset = arrays.spans(np.searchsorted(bottom, top) - np.arange(len(top)) - 1)
    b = a + 1 + offset
    low = bottom.imag[b]
    high = np.minimum(top.imag[a], top.imag[b])
    dx_low = interpolate_x(a, low) - interpolate_x(b, low)
    dx_high = interpolate_x(a, high) - interpolate_x(b, high)
    crosses = dx_low * dx_high < 0
    crossings = owner[a[crosses]] + 1j * (
        low[crosses]
        + (high - low)[crosses] * dx_low[crosses] / (dx_low - dx_high)[crosses]
    )

    slab_bounds = np.unique(np.concatenate([bottom, top, crossings]))
    first_slab = np.searchsorted(slab_bounds, bottom)
    edge, offset = arrays.spans(np.searchsorted(slab_bounds, top) - first_slab)
    slab = first_slab[edge] + offset
    y_bottom = slab_bounds.imag[slab]
    y_top = slab_bounds.imag[slab + 1]
    x_bottom = interpolate_x(edge, y_bottom)
    x_top = interpolate_x(edge, y_top)
    left, right = np.lexsort((x_bottom + x_top, slab)).reshape(-1, 2).T
    return owner[edge[left]], {
        "y0": y_bottom[left],
        "y1": y_top[left],
        "left0": x_bottom[left],
        "left1": x_top[left],
        "right0": x_bottom[right],
        "right1": x_top[right],
    }
