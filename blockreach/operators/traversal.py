"""Split long lines at grid cell boundaries, so that each joins only to features along its path.

The bounding box area of a diagonal line grows quadratically with its length, and is nearly all empty. So each edge is
traced across the grid (as in Amanatides and Woo, 1987), and the line is split wherever it enters another cell.
Each segment is then joined as a separate small geometry, and the segment count grows only linearly with length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from blockreach.functions.batches import with_optimizer_barrier
from blockreach.functions.geometry import BOX_FIELDS
from blockreach.functions.sqltext import double, let, struct


def is_long_line_sql(cell_size: float) -> str:
    """Return a SQL predicate for geometries that have no interior and are wider or taller than a grid cell.

    Applies to right-side rows of ``contact.prepare_outlines`` with flattened bounding boxes.
    """
    return f"(NOT b_solid AND greatest(b_xmax - b_xmin, b_ymax - b_ymin) > {double(cell_size)})"


def split_long_lines(outlines: DataFrame, cell_size: float) -> DataFrame:
    """Replace each long line with one row per segment, preserving other columns. Each segment lies within one cell."""
    is_long = is_long_line_sql(cell_size)
    runs = outlines.filter(is_long).withColumn("_run", explode("b_runs")).drop("b_runs")
    paths = runs.withColumn(
        "_path", with_optimizer_barrier(expr(_with_crossings_sql("_run", cell_size)))
    )
    segments = paths.withColumn(
        "_piece", expr(f"explode({_pieces_sql('_path', cell_size)})")
    )
    segments = segments.withColumns(
        {
            f"b_{field}": expr(f"array_{field[1:]}(_piece.{field[0]})")
            for field in BOX_FIELDS
        }
    )
    # In a run, every vertex but the last starts an edge, so the path's final vertex is repeated.
    coords = {
        f"{axis}s": f"concat(_piece.{axis}, slice(_piece.{axis}, -1, 1))"
        for axis in "xy"
    }
    run = struct(**{field: f"b_{field}" for field in BOX_FIELDS}, opens="1", **coords)
    segments = segments.withColumn("b_runs", expr(f"array({run})")).drop(
        "_run", "_path", "_piece"
    )
    return outlines.filter(f"NOT {is_long}").unionByName(segments)


def _with_crossings_sql(run: str, cell_size: float) -> str:
    """Return SQL for the run's vertices, with each edge's grid line intersections inserted in order."""
    size_sql = double(cell_size)
    starts = {axis: f"{run}.{axis}s[n]" for axis in "xy"}
    ends = {axis: f"{run}.{axis}s[n + 1]" for axis in "xy"}

    def crossing_fractions_sql(axis: str) -> str:
        min_cell, max_cell = (
            f"floor({func}({starts[axis]}, {ends[axis]}) / {size_sql})"
            for func in ("least", "greatest")
        )
        fraction = (
            f"(line * {size_sql} - {starts[axis]}) / ({ends[axis]} - {starts[axis]})"
        )
        return f"if({min_cell} < {max_cell}, transform(sequence({min_cell} + 1, {max_cell}), line -> {fraction}), array())"

    point = struct(
        **{
            axis: f"{starts[axis]} + share * ({ends[axis]} - {starts[axis]})"
            for axis in "xy"
        }
    )
    edge_points = f"transform(sort_array(concat(array(0D), {crossing_fractions_sql('x')}, {crossing_fractions_sql('y')})), share -> {point})"
    last_vertex = struct(**{axis: f"element_at({run}.{axis}s, -1)" for axis in "xy"})
    return f"concat(flatten(transform(sequence(0, size({run}.xs) - 2), n -> {edge_points})), array({last_vertex}))"


def _pieces_sql(path: str, cell_size: float) -> str:
    """Return SQL that splits a path into segments of consecutive edges whose midpoints lie in the same cell."""
    midpoint_cell = struct(
        **{
            axis: f"floor(({path}[n].{axis} + {path}[n + 1].{axis}) / {double(2 * cell_size)})"
            for axis in "xy"
        }
    )
    vertex_count = "coalesce(get(firsts, n + 1), size(cells)) - start + 1"
    return let(
        f"transform(firsts, (start, n) -> slice({path}, start + 1, {vertex_count}))",
        cells=f"transform(sequence(0, size({path}) - 2), n -> {midpoint_cell})",
        firsts="filter(sequence(0, size(cells) - 1), n -> n = 0 OR cells[n] != get(cells, n - 1))",
    )
