"""Convert lines and polygons to weighted straight segments: rows with ``x1``, ``y1``, ``x2``, ``y2``.

A line segment is weighted by its length. A thin horizontal strip of a polygon is represented by its midline and
weighted by its area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, inline_outer, struct, when

from blockreach.functions.batches import apply_arrow_kernel
from blockreach.functions.geometry import usable_parts
from blockreach.functions.sqltext import double, total
from blockreach.kernels import trapezoids as kernel
from blockreach.operators.layers import reproject, filter_usable_geometries
from blockreach.session import spread

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")

_LENGTH_SQL = "sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
_TRAPEZOIDS_TYPE = "array<struct<y0: double, y1: double, left0: double, left1: double, right0: double, right1: double>>"
# Strip boundaries snap to this many levels per band, so that a band's levels fit in a 64-bit mask.
_LEVELS = 60
# Maximum horizontal extent of a strip's side, in band heights. This keeps each strip close to a rectangle.
_MAX_SLANT = 4


def path_segments(df: DataFrame, paths_col: str) -> DataFrame:
    """Return one row per pair of consecutive vertices in ``paths_col``, and drop that column."""
    vertices = df.selectExpr("*", f"explode_outer({paths_col}) AS _path")
    vertices = vertices.selectExpr("*", "posexplode(_path) AS (_no, _end)")
    endpoints = (
        "get(_path, _no - 1)[0] AS x1",
        "get(_path, _no - 1)[1] AS y1",
        "_end[0] AS x2",
        "_end[1] AS y2",
    )
    return (
        vertices.filter("_no > 0")
        .selectExpr("*", *endpoints)
        .drop(paths_col, "_path", "_no", "_end")
    )


def split_segments(segments: DataFrame, max_length: float) -> DataFrame:
    """Split each segment into equal pieces no longer than ``max_length``."""
    with_counts = segments.selectExpr(
        "*", f"greatest(ceil({_LENGTH_SQL} / {double(max_length)}), 1L) AS _pieces"
    )
    pieces = with_counts.selectExpr("*", "explode(sequence(0L, _pieces - 1)) AS _piece")
    endpoints = {
        f"{axis}{i + 1}": expr(
            f"{axis}1 + ({axis}2 - {axis}1) * (_piece + {i}) / _pieces"
        )
        for axis in "xy"
        for i in (0, 1)
    }
    return pieces.withColumns(endpoints).drop("_pieces", "_piece")


def line_segments(lines: DataFrame, max_length: float) -> DataFrame:
    """Split a line layer into short segments, deduplicating shared edges and summing their ``weight``."""
    edges = path_segments(
        filter_usable_geometries(reproject(lines)).select("geometry.parts"), "parts"
    )
    edge_counts = (
        edges.filter("x1 != x2 OR y1 != y2").groupBy(*ENDPOINT_COLUMNS).count()
    )
    return split_segments(edge_counts, max_length).selectExpr(
        *ENDPOINT_COLUMNS, f"count * {_LENGTH_SQL} AS weight"
    )


def polygons_to_strips(
    polygons: DataFrame, strips_per_polygon: int, tallest: float
) -> DataFrame:
    """Split each polygon into about ``strips_per_polygon`` strips at most ``tallest`` high, keeping its attributes."""
    attributes = polygons.drop("geometry").columns
    total_area = total(f"transform(trapezoids, t -> {_area_sql('t.')})")
    trapezoids = _with_trapezoids(polygons).selectExpr("*", f"{total_area} AS ground")
    trapezoids = trapezoids.select(*attributes, "ground", inline_outer("trapezoids"))
    num_strips = f"ceil(greatest(try_divide({strips_per_polygon} * {_area_sql('')}, ground), (y1 - y0) / {double(tallest)}, 1D))"
    strips = trapezoids.selectExpr("*", f"{num_strips} AS strips").selectExpr(
        "*", "explode(sequence(1L, strips)) AS strip"
    )
    y = "(y0 + (y1 - y0) * (strip - 0.5D) / strips)"
    left = _side_sql("left", y)
    right = _side_sql("right", y)
    weight = f"({right} - {left}) * (y1 - y0) / strips AS weight"
    endpoints = [
        f"{value} AS {name}"
        for value, name in zip((left, y, right, y), ENDPOINT_COLUMNS)
    ]
    return strips.selectExpr(*attributes, *endpoints, weight).filter("weight > 0")


def dissolve_to_strips(polygons: DataFrame, height: float, width: float) -> DataFrame:
    """Return the union of the polygons as non-overlapping strips of at most ``height`` by ``width`` metres.

    Every polygon is split into strips on a common grid of bands and columns. Strips in one grid cell are split
    again at each other's levels, so that overlapping ones lie on the same scanline and can be merged.
    """
    level_height = double(height / _LEVELS)
    mid_y = f"(band * {_LEVELS} + (low + high) / 2) * {level_height}"
    shapes = spread(
        filter_usable_geometries(polygons).select("geometry").distinct(),
        "geometry.bbox",
    )
    strips = _split_into_bands(
        _with_trapezoids(shapes).select(inline_outer("trapezoids")), height
    )
    # Snap endpoints to a lattice to bound the number of strips per grid cell, however many polygons overlap it.
    sides = [
        f"rint({_side_sql(side, mid_y)} / {level_height}) * {level_height} AS {side}"
        for side in ("left", "right")
    ]
    merged = _remove_overlaps(
        _split_at_grid_columns(strips.selectExpr("band", "low", "high", *sides), width)
    )
    weight = f"(x2 - x1) * (high - low) * {level_height} AS weight"
    return merged.selectExpr("x1", f"{mid_y} AS y1", "x2", f"{mid_y} AS y2", weight)


def _with_trapezoids(polygons: DataFrame) -> DataFrame:
    return reproject(polygons).withColumn(
        "trapezoids",
        apply_arrow_kernel(kernel.trapezoids, _TRAPEZOIDS_TYPE, usable_parts()),
    )


def _area_sql(prefix: str) -> str:
    return f"(({prefix}right0 - {prefix}left0) + ({prefix}right1 - {prefix}left1)) * ({prefix}y1 - {prefix}y0) / 2"


def _side_sql(side: str, y: str) -> str:
    """Build SQL that interpolates x on a trapezoid's ``left`` or ``right`` side at ``y``, clamped to the trapezoid."""
    return f"({side}0 + ({side}1 - {side}0) * least(greatest(({y} - y0) / (y1 - y0), 0D), 1D))"


def _split_into_bands(trapezoids: DataFrame, height: float) -> DataFrame:
    """Split trapezoids into strips, each spanning levels ``low`` to ``high`` of a single ``band``."""
    level_height = double(height / _LEVELS)
    level_bounds = (
        f"bigint(rint(y0 / {level_height})) AS bottom",
        f"bigint(rint(y1 / {level_height})) AS top",
    )
    snapped = trapezoids.selectExpr("*", *level_bounds).filter("top > bottom")
    dx_per_level = f"greatest(abs(left1 - left0), abs(right1 - right0), {level_height}) / (top - bottom)"
    bands = snapped.selectExpr(
        "*",
        f"greatest(floor({double(_MAX_SLANT * height)} / ({dx_per_level})), 1L) AS stride",
        f"explode(sequence(floor(bottom / {_LEVELS}), floor((top - 1) / {_LEVELS}))) AS band",
    )
    start_level = f"greatest(bottom - band * {_LEVELS}, 0)"
    end_level = f"least(top - band * {_LEVELS}, {_LEVELS})"
    strips = bands.selectExpr(
        "*", f"explode(sequence({start_level}, {end_level} - 1, stride)) AS low"
    )
    return strips.selectExpr("*", f"least(low + stride, {end_level}) AS high")


def _split_at_grid_columns(strips: DataFrame, width: float) -> DataFrame:
    """Split strips at grid column boundaries, keeping only the longest of those with the same start and levels."""
    width_sql = double(width)
    exploded = strips.selectExpr(
        "*",
        f"explode(sequence(floor(left / {width_sql}), floor(right / {width_sql}))) AS col",
    )
    strips_by_start = exploded.groupBy(
        "band", "col", "low", "high", expr(f"greatest(left, col * {width_sql}) AS x1")
    )
    return strips_by_start.agg(
        expr(f"max(least(right, (col + 1) * {width_sql})) AS x2")
    )


def _remove_overlaps(strips: DataFrame) -> DataFrame:
    """Split strips at every level used in their grid cell, then trim overlaps with earlier strips on each scanline."""
    cell_window = Window.partitionBy("band", "col")
    strips = strips.withColumn(
        "cuts",
        expr("bit_or(shiftleft(1L, int(low)) | shiftleft(1L, int(high)))").over(
            cell_window
        ),
    )
    strips = strips.withColumn("low", expr("explode(sequence(low, high - 1))")).filter(
        "bit_get(cuts, int(low)) = 1"
    )
    higher_cuts = "shiftright(cuts, int(low) + 1)"
    next_cut = expr(f"low + 1 + bit_count(({higher_cuts} & -{higher_cuts}) - 1)")
    preceding_window = cell_window.orderBy("low", "x1", "x2").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_previous_end = F.max(struct("low", "x2")).over(preceding_window)
    start = greatest(
        "x1", when(max_previous_end["low"] == col("low"), max_previous_end["x2"])
    )
    return strips.withColumns({"high": next_cut, "x1": start}).filter("x2 > x1")
