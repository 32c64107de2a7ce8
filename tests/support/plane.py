"""Brute-force reference geometry: pairwise edge comparisons and a projection without series expansions."""

from functools import cached_property

import numpy as np

_A, _F = 6378137.0, 1 / 298.257222101
_ECCENTRICITY = np.sqrt(_F * (2 - _F))
_LAT0, _LON0 = np.radians([4.596200416667, -74.077507916667])
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(8)
_BOUNDS_BY_SRID = {
    4326: (-84, -6, -64, 16),
    3116: (-500_000, -500_000, 2_500_000, 2_500_000),
}


def to_metres(degrees):
    """Project lon/lat degrees to Transverse Mercator by evaluating the meridian arc at a complex latitude."""
    lon, lat = np.radians(np.asarray(degrees, float)).T
    isometric_lat = (
        np.arctanh(np.sin(lat))
        - _ECCENTRICITY * np.arctanh(_ECCENTRICITY * np.sin(lat))
        + 1j * (lon - _LON0)
    )
    sin_lat = np.tanh(isometric_lat)
    for _ in range(8):
        sin_lat = np.tanh(
            isometric_lat + _ECCENTRICITY * np.arctanh(_ECCENTRICITY * sin_lat)
        )
    projected = _meridian_arc(np.arcsin(sin_lat)) - _meridian_arc(np.array([_LAT0]))
    return np.column_stack([projected.imag, projected.real]) + 1_000_000


def to_degrees(metres):
    degrees = np.tile(np.degrees([_LON0, _LAT0]), (len(metres), 1))
    for _ in range(20):
        degrees += (np.asarray(metres) - to_metres(degrees)) / 111_000
    return degrees


def _meridian_arc(latitude):
    sample_lats = latitude[:, None] * (_NODES + 1) / 2
    return (
        _A
        * (1 - _ECCENTRICITY**2)
        * latitude
        / 2
        * ((1 - (_ECCENTRICITY * np.sin(sample_lats)) ** 2) ** -1.5 @ _WEIGHTS)
    )


def is_usable(parts, srid):
    west, south, east, north = _BOUNDS_BY_SRID[srid]

    def is_valid_vertex(vertex):
        is_numeric = isinstance(vertex, (list, tuple)) and [
            type(coord) in (int, float) for coord in vertex[:2]
        ] == [True, True]
        return is_numeric and west <= vertex[0] <= east and south <= vertex[1] <= north

    def is_non_empty_list_of(items, predicate):
        return isinstance(items, list) and len(items) > 0 and all(map(predicate, items))

    return is_non_empty_list_of(
        parts, lambda part: is_non_empty_list_of(part, is_valid_vertex)
    )


def build_shape(kind, parts, srid):
    """Return a Shape in metres, or None if the coordinates are empty, malformed or out of bounds."""
    if not is_usable(parts, srid):
        return None
    parts_2d = [np.array([vertex[:2] for vertex in part], float) for part in parts]
    return Shape(
        kind, [to_metres(part) for part in parts_2d] if srid == 4326 else parts_2d
    )


def point_of(row):
    return build_shape("point", [[[row["lon"], row["lat"]]]], 4326)


def close_ring(ring):
    return ring if (ring[0] == ring[-1]).all() else np.vstack([ring, ring[:1]])


def signed_area(ring):
    x, y = (ring - ring[0]).T
    return float(np.sum(x * np.roll(y, -1) - y * np.roll(x, -1)) / 2)


def distance_to_edges(points, edges):
    """Return the distance from each point to the nearest edge."""
    start = edges[:, 0] + 1j * edges[:, 1]
    direction = edges[:, 2] - edges[:, 0] + 1j * (edges[:, 3] - edges[:, 1])
    offset = (points[:, 0] + 1j * points[:, 1])[:, None] - start
    fraction = np.clip(
        (offset * direction.conj()).real / np.maximum(np.abs(direction) ** 2, 1e-30),
        0,
        1,
    )
    return np.abs(offset - fraction * direction).min(axis=1)


def find_edge_crossings(edges_a, edges_b):
    """Return a mask of edge pairs that cross, with each edge's endpoints strictly on opposite sides of the other."""

    def separates_endpoints(a, b):
        x1, y1, x2, y2 = a.T[:, :, None]
        orientations = [
            np.sign((x2 - x1) * (b[:, k + 1] - y1) - (y2 - y1) * (b[:, k] - x1))
            for k in (0, 2)
        ]
        return orientations[0] * orientations[1] < 0

    return (
        separates_endpoints(edges_a, edges_b) & separates_endpoints(edges_b, edges_a).T
    )


def is_self_intersecting(edges):
    """Return whether any two edges cross, comparing each west-to-east batch only with edges overlapping its x range."""
    west, east = np.sort(edges[:, ::2], axis=1).T
    batches = np.array_split(np.argsort(west), len(edges) // 200 + 1)
    return any(
        find_edge_crossings(
            edges[b], edges[(west <= east[b].max()) & (east >= west[b].min())]
        ).any()
        for b in batches
    )


def distance_to_boxes(box, boxes):
    return np.hypot(
        *np.maximum(np.maximum(box[:2] - boxes[:, 2:], boxes[:, :2] - box[2:]), 0).T
    )


def distance_to_nearest(points, shapes, max_distance):
    """Return the distance from each point to the nearest shape, capped at ``max_distance``."""
    distances = np.full(len(points), float(max_distance))
    boxes = np.hstack([points, points])
    for shape in shapes:
        is_candidate = distance_to_boxes(shape.box, boxes) < distances
        distances[is_candidate] = np.minimum(
            distances[is_candidate], shape.distance_to_points(points[is_candidate])
        )
    return distances


def can_simplify_span(ring, start, end, tolerance):
    """Return whether a single edge approximates the ring from vertex ``start`` to ``end`` within the tolerance."""
    edge = np.concatenate([ring[start], ring[end]])[None]
    return distance_to_edges(ring[start : end + 1], edge).max() <= tolerance + 1e-6


def is_valid_simplification(ring, simplified, tolerance):
    """Return whether ``simplified`` keeps both endpoints and enough vertices, and is within tolerance of the rest."""
    matches = [
        np.flatnonzero(np.abs(ring - vertex).max(axis=1) < 1e-4)
        for vertex in simplified
    ]
    reachable = [n for n in matches[0] if n == 0]
    for candidates in matches[1:]:
        reachable = [
            n
            for n in candidates
            if any(
                m < n and can_simplify_span(ring, m, n, tolerance) for m in reachable
            )
        ]
    return len(ring) - 1 in reachable and len(simplified) >= min(4, len(ring))


class Shape:
    """A point, line or polygon with valid coordinates in metres."""

    def __init__(self, kind, parts):
        self.kind = kind
        self.parts = parts
        self.vertices = np.concatenate(parts)
        self.box = np.concatenate(
            [self.vertices.min(axis=0), self.vertices.max(axis=0)]
        )
        self.centre = (self.box[:2] + self.box[2:]) / 2

    @cached_property
    def edges(self):
        end_index = 0 if self.kind == "polygon" else -1
        return np.concatenate(
            [
                np.hstack([part, np.vstack([part[1:], part[end_index]])])
                for part in self.parts
            ]
        )

    @property
    def length(self):
        return float(np.hypot(*(self.edges[:, 2:] - self.edges[:, :2]).T).sum())

    def cuts(self, scanline_ys):
        """Return the x coordinate where each horizontal scanline crosses each edge, or NaN if it does not."""
        x1, y1, x2, y2 = self.edges.T
        y = np.asarray(scanline_ys)[:, None]
        return np.where(
            (y1 > y) != (y2 > y),
            x1 + (y - y1) * (x2 - x1) / np.where(y1 == y2, 1, y2 - y1),
            np.nan,
        )

    def contains(self, points):
        return ((self.cuts(points[:, 1]) > points[:, :1]).sum(axis=1) % 2 == 1) & (
            self.kind == "polygon"
        )

    def distance_to_points(self, points):
        return np.where(
            self.contains(points), 0.0, distance_to_edges(points, self.edges)
        )

    def distance(self, other):
        if other.kind == "point":
            return float(self.distance_to_points(other.vertices).min())
        if distance_to_boxes(self.box, other.box[None])[0] == 0:
            has_vertex_inside = (
                self.contains(other.vertices).any()
                or other.contains(self.vertices).any()
            )
            if has_vertex_inside or find_edge_crossings(self.edges, other.edges).any():
                return 0.0
        distances = (
            distance_to_edges(self.vertices, other.edges),
            distance_to_edges(other.vertices, self.edges),
        )
        return float(np.concatenate(distances).min())

    def chords(self, scanline_ys):
        """Return the left and right x coordinates of each scanline's interior intervals, padded with NaN."""
        crossings = np.sort(self.cuts(scanline_ys), axis=1)
        max_crossings = (~np.isnan(crossings)).sum(axis=1).max(initial=0)
        return crossings[:, 0:max_crossings:2], crossings[:, 1:max_crossings:2]

    def area(self):
        return self.shared_area(self)

    def shared_area(self, other, lines=2_000):
        """Estimate the intersection area by scanline integration, accurate to a few parts per million."""
        vertex_ys = np.append(self.vertices[:, 1], other.vertices[:, 1])
        y_breaks = np.union1d(
            np.linspace(
                max(self.box[1], other.box[1]), min(self.box[3], other.box[3]), lines
            ),
            vertex_ys,
        )
        (left, right), (other_left, other_right) = (
            shape.chords((y_breaks[1:] + y_breaks[:-1]) / 2) for shape in (self, other)
        )
        overlap = np.minimum(right[:, :, None], other_right[:, None]) - np.maximum(
            left[:, :, None], other_left[:, None]
        )
        return float(np.nansum(np.maximum(overlap, 0), axis=(1, 2)) @ np.diff(y_breaks))

    def raster(self, cell_size):
        """Rasterize the shape on a fixed grid and return the cell centres inside it."""
        scanline_ys = (
            np.arange(self.box[1] // cell_size, self.box[3] // cell_size + 1) + 0.5
        ) * cell_size
        centres = [np.empty((0, 2))]
        for y, crossings in zip(scanline_ys, np.sort(self.cuts(scanline_ys), axis=1)):
            for left, right in np.ceil(
                crossings[~np.isnan(crossings)] / cell_size - 0.5
            ).reshape(-1, 2):
                x = (np.arange(left, right) + 0.5) * cell_size
                centres.append(np.column_stack([x, np.full(len(x), y)]))
        return np.concatenate(centres)


class ShapeCollection(list):
    """A list of shapes in row order, with None for rows with invalid coordinates."""

    @cached_property
    def boxes(self):
        return np.array(
            [[np.nan] * 4 if shape is None else shape.box for shape in self]
        ).reshape(-1, 4)

    def near(self, shape, max_distance):
        """Return the distance to each shape within ``max_distance`` of ``shape``, keyed by row index."""
        if shape is None:
            return {}
        candidates = np.flatnonzero(
            distance_to_boxes(shape.box, self.boxes) <= max_distance
        ).tolist()
        if all(len(self[n].vertices) == 1 for n in candidates):
            distances = shape.distance_to_points(self.boxes[candidates, :2]).tolist()
        else:
            distances = [shape.distance(self[n]) for n in candidates]
        return {
            n: distance
            for n, distance in zip(candidates, distances)
            if distance <= max_distance
        }

    def count_near(self, shape, max_distance):
        """Count the shapes within ``max_distance`` of ``shape``.

        Shapes whose entire bounding box is in range of its first vertex skip the exact distance check.
        """
        if shape is None:
            return 0
        vertex = shape.vertices[0]
        box_in_range = (
            np.hypot(
                *np.maximum(vertex - self.boxes[:, :2], self.boxes[:, 2:] - vertex).T
            )
            <= max_distance
        )
        candidates = np.flatnonzero(
            ~box_in_range & (distance_to_boxes(shape.box, self.boxes) <= max_distance)
        )
        return int(box_in_range.sum()) + len(
            ShapeCollection(self[n] for n in candidates).near(shape, max_distance)
        )
