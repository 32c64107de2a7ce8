"""Geometry repair for the few polygons whose rings cross, touch or nest.

Coordinates are snapped to integer micrometres and intersections are stored as exact fractions, so the geometric
predicates are not affected by floating-point error.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa

_UNITS_PER_M = 1_000_000
# Rings with a mean width below this many micrometres are dropped as slivers.
_MIN_WIDTH = 100

Point = tuple[int | Fraction, int | Fraction]
Edge = tuple[Point, Point]


def clean_rings(polygons: pa.Array) -> pa.Array:
    """Rebuild polygons as equivalent closed simple rings, each clockwise shell followed by its anticlockwise holes."""
    cleaned = [
        None if rings is None else _repair_rings(rings)
        for rings in polygons.to_pylist()
    ]
    return pa.array(cleaned, pa.list_(pa.list_(pa.list_(pa.float64()))))


def _repair_rings(rings: list) -> list:
    snapped_rings = [
        [(round(v[0] * _UNITS_PER_M), round(v[1] * _UNITS_PER_M)) for v in ring]
        for ring in rings
    ]
    boundary = _extract_boundary_edges(
        [
            (a, b)
            for ring in snapped_rings
            for a, b in pairwise([*ring, ring[0]])
            if a != b
        ]
    )
    loops = [
        loop
        for walk in _trace_interior_faces(boundary)
        for loop in _split_into_simple_loops(walk)
        if _exceeds_min_width(loop)
    ]
    polygons = [
        [loop]
        for loop in sorted(loops, key=_twice_area, reverse=True)
        if _twice_area(loop) < 0
    ]
    for hole in (loop for loop in loops if _twice_area(loop) > 0):
        enclosing_by_area = (
            polygon
            for polygon in polygons
            if _inside_on_right(hole, pairwise(polygon[0]))
        )
        next(enclosing_by_area, []).append(hole)
    return [
        [[float(x / _UNITS_PER_M), float(y / _UNITS_PER_M)] for x, y in loop]
        for polygon in polygons
        for loop in polygon
    ]


def _orientation(a: Point, b: Point, p: Point) -> int | Fraction:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _twice_area(loop: list[Point]) -> int | Fraction:
    return sum(_orientation(loop[0], a, b) for a, b in pairwise(loop))


def _exceeds_min_width(loop: list[Point]) -> bool:
    return abs(_twice_area(loop)) > _MIN_WIDTH * sum(
        abs(b[0] - a[0]) + abs(b[1] - a[1]) for a, b in pairwise(loop)
    )


def _extract_boundary_edges(edges: list[Edge]) -> list[Edge]:
    """Split edges at every intersection and keep the segments that occur an odd number of times."""
    edges = sorted((min(edge), max(edge)) for edge in edges)
    split_points = [set(edge) for edge in edges]
    for i, (a, b) in enumerate(edges):
        for j in range(i + 1, len(edges)):
            c, d = edges[j]
            if c > b:
                break
            side_c, side_d, side_a, side_b = (
                _orientation(a, b, c),
                _orientation(a, b, d),
                _orientation(c, d, a),
                _orientation(c, d, b),
            )
            split_points[i].update(
                p for p, side in ((c, side_c), (d, side_d)) if side == 0 and a < p < b
            )
            split_points[j].update(
                p for p, side in ((a, side_a), (b, side_b)) if side == 0 and c < p < d
            )
            if side_c * side_d < 0 and side_a * side_b < 0:
                t = Fraction(side_a, side_a - side_b)
                intersection = (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
                split_points[i].add(intersection)
                split_points[j].add(intersection)
    segment_counts = Counter(
        segment for points in split_points for segment in pairwise(sorted(points))
    )
    return [segment for segment, count in segment_counts.items() if count % 2]


def _trace_interior_faces(boundary: list[Edge]) -> list[list[Point]]:
    """Trace faces by always taking the sharpest right turn, keeping walks with the polygon interior on their right."""
    adjacency = defaultdict(list)
    for a, b in boundary:
        adjacency[a].append(b)
        adjacency[b].append(a)
    next_vertex = {}
    for node, neighbours in adjacency.items():
        if len(neighbours) > 2:
            neighbours.sort(key=lambda p: _pseudo_angle(p[0] - node[0], p[1] - node[1]))
        next_vertex.update(
            {
                (predecessor, node): successor
                for predecessor, successor in pairwise([*neighbours, neighbours[0]])
            }
        )
    walks = []
    for half_edge in list(next_vertex):
        walk = [half_edge[0]]
        while half_edge in next_vertex:
            walk.append(half_edge[1])
            half_edge = (half_edge[1], next_vertex.pop(half_edge))
        if len(walk) > 1 and _inside_on_right(walk, boundary):
            walks.append(walk)
    return walks


def _pseudo_angle(dx: int | Fraction, dy: int | Fraction) -> Fraction:
    """Return an exact sort key that increases with the anticlockwise angle of a direction."""
    pseudo_cosine = Fraction(dx) / (abs(dx) + abs(dy))
    return 1 - pseudo_cosine if dy >= 0 else 3 + pseudo_cosine


def _inside_on_right(walk: list[Point], edges: Iterable[Edge]) -> bool:
    """Return whether the right side of a closed walk is inside ``edges``.

    Casts a ray east from the midpoint of a northbound edge and applies the even-odd rule.
    """
    a, b = next((a, b) for a, b in pairwise(walk) if a[1] < b[1])
    twice_ray_y = a[1] + b[1]
    straddling_edges = (
        (c, d) for c, d in edges if (2 * c[1] > twice_ray_y) != (2 * d[1] > twice_ray_y)
    )
    return (
        sum(
            (_orientation(c, d, a) + _orientation(c, d, b)) * (d[1] - c[1]) > 0
            for c, d in straddling_edges
        )
        % 2
        == 1
    )


def _split_into_simple_loops(walk: list[Point]) -> list[list[Point]]:
    """Split a closed walk into simple loops at repeated vertices."""
    loops, path = [], {}
    for point in walk:
        if point in path:
            loop = [point]
            while point in path:
                loop.append(path.popitem()[0])
            loops.append(loop[::-1])
        path[point] = None
    return loops
