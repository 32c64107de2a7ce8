"""SQL expression builders for distances and predicates on bounding boxes and edges (line segments).

Boxes and edges are identified by column prefix: box ``a_`` uses ``a_xmin`` to ``a_ymax``, and edge ``a_``
runs from (``a_x1``, ``a_y1``) to (``a_x2``, ``a_y2``). A prefix such as ``box.`` reads struct fields instead.
All returned distances are squared.
"""

from __future__ import annotations

from blockreach.functions.sqltext import double, square


def box_distance_sql(a: str, b: str) -> str:
    """Return the squared distance between two bounding boxes, a lower bound on that between their geometries."""
    gaps = (
        square(f"greatest({a}{k}min - {b}{k}max, {b}{k}min - {a}{k}max, 0D)")
        for k in "xy"
    )
    return f"({' + '.join(gaps)})"


def box_edge_distance_sql(box: str, edge: str) -> str:
    """Return the squared distance between a box and an edge's bounding box."""
    endpoints = {k: f"({edge}{k}1, {edge}{k}2)" for k in "xy"}
    gaps = (
        square(
            f"greatest({box}{k}min - greatest{endpoints[k]}, least{endpoints[k]} - {box}{k}max, 0D)"
        )
        for k in "xy"
    )
    return f"({' + '.join(gaps)})"


def boxes_intersect_sql(a: str, b: str, margin: float = 0.0) -> str:
    """Check whether two boxes are at most ``margin`` apart along each axis."""
    conditions = (
        f"{p}{k}min - {q}{k}max <= {double(margin)}"
        for k in "xy"
        for p, q in ((a, b), (b, a))
    )
    return f"({' AND '.join(conditions)})"


def distance_upper_bound_sql(a: str, b: str) -> str:
    """Return an upper bound on the squared distance between two geometries.

    The bound holds because each geometry touches every side of its bounding box.
    """

    def side_gap_sq(k: str) -> str:
        return square(f"least(abs({a}{k}min - {b}{k}max), abs({b}{k}min - {a}{k}max))")

    def max_span_sq(k: str) -> str:
        return square(f"greatest({a}{k}max - {b}{k}min, {b}{k}max - {a}{k}min)")

    return f"least({side_gap_sq('x')} + {max_span_sq('y')}, {side_gap_sq('y')} + {max_span_sq('x')})"


def farthest_corner_sql(box: str, x: str, y: str) -> str:
    """Return the squared distance from a point to the farthest corner of a box."""
    spans = (
        square(f"greatest({coord} - {box}{k}min, {box}{k}max - {coord})")
        for k, coord in (("x", x), ("y", y))
    )
    return f"({' + '.join(spans)})"


def orientation_sql(edge: str, x: str, y: str) -> str:
    """Return the cross product: positive if the point is left of the edge, negative if right and 0 if collinear."""
    return f"(({edge}x2 - {edge}x1) * ({y} - {edge}y1) - ({edge}y2 - {edge}y1) * ({x} - {edge}x1))"


def edges_cross_sql(edge_a: str, edge_b: str) -> str:
    """Check whether two edges intersect at exactly one point that is not an endpoint of either."""

    def straddles(a: str, b: str) -> str:
        return f"{orientation_sql(a, b + 'x1', b + 'y1')} * {orientation_sql(a, b + 'x2', b + 'y2')} < 0"

    return f"({straddles(edge_a, edge_b)} AND {straddles(edge_b, edge_a)})"


def point_edge_distance_sql(x: str, y: str, edge: str) -> str:
    """Return the squared distance from a point to an edge. Zero-length edges are supported."""
    dx = f"({edge}x2 - {edge}x1)"
    dy = f"({edge}y2 - {edge}y1)"
    px, py = f"({x} - {edge}x1)", f"({y} - {edge}y1)"
    t = f"(({px} * {dx} + {py} * {dy}) / ({dx} * {dx} + {dy} * {dy} + 1e-300D))"
    # Clamp the projection parameter to [0, 1], avoiding the branches that least and greatest would add.
    t_clamped = f"((abs({t}) - abs({t} - 1) + 1) * 0.5D)"
    return f"({square(f'{px} - {t_clamped} * {dx}')} + {square(f'{py} - {t_clamped} * {dy}')})"


def ray_crosses_sql(x: str, y: str, edge: str) -> str:
    """Check whether a ray cast from a point in the positive x direction crosses the edge."""
    return f"(({edge}y1 > {y}) != ({edge}y2 > {y}) AND ({orientation_sql(edge, x, y)} > 0) = ({edge}y2 > {y}))"
