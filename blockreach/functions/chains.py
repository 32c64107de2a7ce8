"""Convert the ``geometry`` column to polylines so that points, lines and polygons share the same distance logic.

In a polyline (``chain`` in the SQL), every vertex except the last starts an edge: rings are closed, and lines and
points repeat their last vertex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, least, when

from blockreach.functions import geometry as geo
from blockreach.functions.sqltext import double, let, struct

_EDGES_PER_RUN = 12


def edge_runs() -> Column:
    """Split a usable geometry into short runs of edges, each with a bounding box so that distant runs can be pruned.

    Each run holds the bounding box fields, ``xs`` and ``ys``. ``opens`` is the 1-based part number on the first run
    of a part and 0 on the others.
    """
    axes = {"xs": "transform(chain, v -> v[0])", "ys": "transform(chain, v -> v[1])"}
    run_bbox = {
        field: f"array_{field[1:]}(run.{field[0]}s)" for field in geo.BOX_FIELDS
    }
    run = let(
        struct(
            **run_bbox, opens="if(start = 1, part_no + 1, 0)", xs="run.xs", ys="run.ys"
        ),
        run=struct(
            **{
                name: f"slice(axes.{name}, start, {_EDGES_PER_RUN + 1})"
                for name in axes
            }
        ),
    )
    start_indices = f"sequence(1, size(chain) - 1, {_EDGES_PER_RUN})"
    runs = let(
        f"transform({start_indices}, start -> {run})",
        chain=_polyline_sql("part"),
        axes=struct(**axes),
    )

    # Fast path: most geometries fit in a single run and can reuse their precomputed bounding box.
    fits_single_run = (
        f"size(geometry.parts) = 1 AND size(geometry.parts[0]) <= {_EDGES_PER_RUN}"
    )
    single_run = struct(
        **{field: f"geometry.bbox.{field}" for field in geo.BOX_FIELDS},
        opens="1",
        **axes,
    )
    single_run_array = (
        f"transform(array({_polyline_sql('geometry.parts[0]')}), chain -> {single_run})"
    )
    return expr(
        f"if({fits_single_run}, {single_run_array}, flatten(transform(geometry.parts, (part, part_no) -> {runs})))"
    )


def part_polylines() -> Column:
    """Return one polyline per part of a usable geometry."""
    return expr(f"transform(geometry.parts, part -> {_polyline_sql('part')})")


def buffer_source_paths(distance: float) -> Column:
    """Return paths whose combined buffer at ``distance`` equals the geometry's buffer.

    These are the geometry's polylines, plus a grid of interior points for polygons so wide that buffering the
    boundary may not cover the interior. Returns null for an unusable geometry.
    """
    polylines = part_polylines()
    is_wide = (col("geometry.kind") == "polygon") & (
        least(geo.bbox_extent("x"), geo.bbox_extent("y")) > 1.9 * distance
    )
    return when(is_wide, concat(polylines, _interior_grid_points(distance))).when(
        geo.is_usable(), polylines
    )


def _polyline_sql(part: str) -> str:
    is_closed_ring = (
        f"geometry.kind = 'polygon' AND size({part}) > 1 AND {geo.is_closed_sql(part)}"
    )
    end_vertex = f"element_at({part}, if(geometry.kind = 'polygon', 1, -1))"
    return f"if({is_closed_ring}, {part}, concat({part}, array({end_vertex})))"


def _interior_grid_points(spacing: float) -> Column:
    """Return the points of a square grid that lie inside a polygon, each as a zero-length polyline."""

    def crosses_ray(a: str, b: str) -> str:
        is_left = f"({b}[0] - {a}[0]) * (y - {a}[1]) > ({b}[1] - {a}[1]) * (x - {a}[0])"
        return f"({a}[1] > y) != ({b}[1] > y) AND ({is_left}) = ({b}[1] > y)"

    step = double(spacing)
    index_ranges = (
        f"sequence(ceil(geometry.bbox.{k}min / {step}), floor(geometry.bbox.{k}max / {step}))"
        for k in "xy"
    )
    xs, ys = (f"transform({indices}, n -> n * {step})" for indices in index_ranges)
    crossings = f"flatten(transform(geometry.parts, ring -> {geo.transform_edges_sql('ring', crosses_ray)}))"
    interior_xs = f"filter({xs}, x -> size(array_remove({crossings}, false)) % 2 = 1)"
    return expr(
        f"flatten(transform({ys}, y -> transform({interior_xs}, x -> array_repeat(array(x, y), 2))))"
    )
