"""The geometry struct and measurements computed in a single pass over its vertices.

A geometry is ``struct<kind, parts, bbox>``:

* ``kind`` is ``point``, ``line`` or ``polygon``.
* ``parts`` lists rings, paths or single points; a vertex is ``[x, y]`` and extra coordinates are ignored.
  Polygon rings are implicitly closed, and the interior is defined by the even-odd rule.
* ``bbox`` is set only if the geometry is *usable*: it has at least one vertex, no null or empty parts, and all its
  vertices lie within the valid CRS bounds. Unusable geometries keep their rows but never match a proximity query.

Measurements read the ``geometry`` column and are null for unusable geometries. Arguments of type ``str`` are column
names or SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col, expr, flatten, isnotnull, when

from blockreach.functions.projection import Crs, get_valid_bounds, project_parts_sql
from blockreach.functions.sqltext import double, let, struct, total

PARTS_TYPE = "array<array<array<double>>>"
BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def shape(kind: str, parts: str, srid: Crs | None) -> Column:
    """Build a geometry struct, validating its vertices against the bounds of ``srid``.

    Pass ``None`` as ``srid`` for parts derived from a usable geometry, since they may extend beyond those bounds.
    """
    usable_sql = "forall(members, member -> size(member) > 0) AND box.xmin IS NOT NULL"
    if srid is not None:
        west, south, east, north = map(double, get_valid_bounds(srid))
        usable_sql += f" AND box.xmin >= {west} AND box.ymin >= {south} AND box.xmax <= {east} AND box.ymax <= {north}"
    # Missing coordinates become NaN, which Spark orders above any upper bound.
    xs, ys = (
        f"transform(flatten(members), v -> coalesce(get(v, {axis}), double('NaN')))"
        for axis in (0, 1)
    )
    bbox = struct(
        xmin="array_min(xs)",
        ymin="array_min(ys)",
        xmax="array_max(xs)",
        ymax="array_max(ys)",
    )
    geometry = struct(kind=kind, parts="members", bbox=f"if({usable_sql}, box, NULL)")
    return expr(let(geometry, members=parts, xs=xs, ys=ys, box=bbox))


def projected(geometry: str, source: Crs, target: Crs) -> Column:
    """Reproject a geometry. Empty geometries stay empty; other unusable geometries get null parts."""
    projected_parts = project_parts_sql(f"{geometry}.parts", source, target)
    parts = f"if({geometry}.bbox IS NOT NULL OR size({geometry}.parts) = 0, {projected_parts}, NULL)"
    return shape(f"{geometry}.kind", parts, None)


def is_usable() -> Column:
    """Return whether the geometry can be measured. Never null."""
    return isnotnull("geometry.bbox")


def usable_parts() -> Column:
    """Return the stored parts, or null if the geometry is unusable."""
    return when(is_usable(), col("geometry.parts"))


def closed_rings() -> Column:
    """Return a polygon's rings in 2D, closing open rings by appending their first vertex."""
    closed_ring = f"if({is_closed_sql('ring')}, ring, concat(ring, array(ring[0])))"
    return _when_usable(
        f"transform(geometry.parts, ring -> transform({closed_ring}, v -> array(v[0], v[1])))"
    )


def part_count() -> Column:
    """Return the number of rings, paths or points."""
    return array_size(usable_parts())


def vertex_count() -> Column:
    """Return the number of stored vertices."""
    return array_size(flatten(usable_parts()))


def centre(axis: str) -> Column:
    """Return the midpoint of the bounding box along ``x`` or ``y``."""
    return expr(f"(geometry.bbox.{axis}min + geometry.bbox.{axis}max) / 2")


def bbox_extent(axis: str) -> Column:
    """Return the size of the bounding box along ``x`` or ``y``."""
    return expr(f"geometry.bbox.{axis}max - geometry.bbox.{axis}min")


def degree_bounds() -> list[Column]:
    """Return the bounding box of a longitude/latitude geometry as four named columns."""
    names = ("lon_min", "lat_min", "lon_max", "lat_max")
    return [
        col(f"geometry.bbox.{field}").alias(name)
        for field, name in zip(BOX_FIELDS, names)
    ]


def length() -> Column:
    """Return the perimeter of a polygon or the length of a line."""
    edge_lengths = transform_edges_sql(
        "part", lambda a, b: f"hypot({b}[0] - {a}[0], {b}[1] - {a}[1])"
    )
    included_lengths = (
        f"slice({edge_lengths}, 1, size(part) - int(geometry.kind != 'polygon'))"
    )
    return _when_usable(
        total(f"flatten(transform(geometry.parts, part -> {included_lengths}))")
    )


def ring_areas() -> Column:
    """Return the signed area of each polygon ring, positive for clockwise (exterior) rings."""

    def trapezoid_term(a: str, b: str) -> str:
        # Measure y relative to the first vertex to preserve floating-point precision.
        return f"({b}[0] - {a}[0]) * (({a}[1] - ring[0][1]) + ({b}[1] - ring[0][1]))"

    return _when_usable(
        f"transform(geometry.parts, ring -> {total(transform_edges_sql('ring', trapezoid_term))} / 2)"
    )


def geometry_fingerprint() -> Column:
    """Return a 128-bit geometry hash to use as a join key instead of the full vertex array. Never null."""
    hash_inputs = (
        "geometry.kind, transform(geometry.parts, part -> size(part)), geometry.parts"
    )
    return expr(
        struct(high=f"xxhash64(1, {hash_inputs})", low=f"xxhash64(2, {hash_inputs})")
    )


def same_vertex_sql(a: str, b: str) -> str:
    """Build a SQL predicate for exact equality of two vertices, ignoring Z."""
    return f"({a}[0] = {b}[0] AND {a}[1] = {b}[1])"


def is_closed_sql(ring: str) -> str:
    """Build a SQL predicate that checks whether a ring's last vertex equals its first."""
    return same_vertex_sql(f"{ring}[0]", f"element_at({ring}, -1)")


def transform_edges_sql(ring: str, edge_fn: Callable[[str, str], str]) -> str:
    """Build a SQL array by applying ``edge_fn`` to the endpoints of each ring edge, including the closing edge."""
    return f"transform({ring}, (v, i) -> {edge_fn('v', f'{ring}[(i + 1) % size({ring})]')})"


def _when_usable(sql_expr: str) -> Column:
    return when(is_usable(), expr(sql_expr))
