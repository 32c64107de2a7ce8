"""Row-wise polygon measurements and transformations. None of these operations shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    transform,
    when,
)

from blockreach.functions import geometry as geo
from blockreach.functions.batches import with_optimizer_barrier, apply_arrow_kernel
from blockreach.functions.projection import METRES
from blockreach.functions.sqltext import let, struct
from blockreach.kernels import rings, shortcuts, trapezoids
from blockreach.operators.layers import (
    reproject,
    filter_usable_geometries,
    with_geometry,
)


def even_odd_area(parts: Column) -> Column:
    """Return the even-odd area of the rings, which may intersect or nest. Null input gives 0."""
    return apply_arrow_kernel(trapezoids.ground_area, "double", parts)


def repair(layer: DataFrame) -> DataFrame:
    """Rebuild polygons as closed simple rings with the same interior, each clockwise exterior ring before its holes.

    A degenerate or unusable geometry becomes empty. Most geometries pass a quick simplicity check and are normalized
    in the JVM; only the rest are sent to Python.
    """
    layer = reproject(layer).withColumn("_rings", geo.closed_rings())
    layer = layer.withColumn(
        "_tidy",
        with_optimizer_barrier(
            expr(f"if(size(_rings) = 1, {_normalize_ring_sql('_rings[0]')}, NULL)")
        ),
    )
    repaired_rings = apply_arrow_kernel(
        rings.clean_rings, geo.PARTS_TYPE, when(isnull("_tidy"), col("_rings"))
    )
    return _with_rings(layer, coalesce("_tidy", repaired_rings, array())).drop("_tidy")


def simplify(layer: DataFrame, tolerance: float) -> DataFrame:
    """Keep the fewest vertices such that each dropped vertex is within ``tolerance`` metres of the edge replacing it.

    Rings are closed first. Each keeps its first and last vertex, and at least four vertices if it had that many.
    """
    if not tolerance > 0:
        raise ValueError(f"the tolerance must be positive, got {tolerance}")
    layer = reproject(layer).withColumn(
        "_rings", with_optimizer_barrier(geo.closed_rings())
    )
    return _with_rings(
        layer,
        apply_arrow_kernel(
            shortcuts.simplify_rings, geo.PARTS_TYPE, "_rings", tolerance=tolerance
        ),
    )


def split_by_orientation(layer: DataFrame) -> DataFrame:
    """Explode each usable geometry into one row per component polygon, numbered from 1 as ``piece_no``.

    Map services list a clockwise exterior ring followed by its holes. The first ring and every later clockwise ring
    therefore start a new polygon, and any other ring is a hole in the current one.
    """
    exterior_indices = array_compact(
        transform(geo.ring_areas(), lambda area, i: when((i == 0) | (area > 0), i))
    )
    layer = filter_usable_geometries(reproject(layer)).withColumns(
        {"_rings": geo.closed_rings(), "_opens": exterior_indices}
    )
    pieces = layer.selectExpr(
        "*", "posexplode_outer(_opens) AS (_no, _first)"
    ).selectExpr("*", "_no + 1 AS piece_no")
    piece_rings = expr(
        "slice(_rings, _first + 1, coalesce(get(_opens, piece_no), size(_rings)) - _first)"
    )
    return _with_rings(pieces, piece_rings).drop("_opens", "_no", "_first")


def _normalize_ring_sql(closed_ring: str) -> str:
    """Build SQL that converts a ring to a clockwise polygon without consecutive duplicate vertices.

    The result is null unless the ring passes a quick simplicity check: all its edges wind the same way around the
    centre of its bounding box, and it crosses the centre's y coordinate upwards exactly once.
    """
    edge_sql = struct(
        sweep="(ring[i][0] - x) * (v[1] - y) - (ring[i][1] - y) * (v[0] - x)",
        passes="ring[i][1] <= y AND v[1] > y",
    )
    return let(
        "CASE WHEN size(array_remove(steps.passes, false)) != 1 THEN NULL "
        "WHEN array_max(steps.sweep) < -0.1D THEN array(ring) "
        "WHEN array_min(steps.sweep) > 0.1D THEN array(reverse(ring)) END",
        ring=f"filter({closed_ring}, (v, i) -> i = 0 OR NOT {geo.same_vertex_sql('v', f'{closed_ring}[i - 1]')})",
        x="(geometry.bbox.xmin + geometry.bbox.xmax) / 2",
        y="(geometry.bbox.ymin + geometry.bbox.ymax) / 2",
        steps=f"transform(slice(ring, 2, size(ring)), (v, i) -> {edge_sql})",
    )


def _with_rings(layer: DataFrame, parts: Column) -> DataFrame:
    rebuilt = with_geometry(
        layer.withColumn("_rings", parts),
        geo.shape("'polygon'", "_rings", None),
        METRES,
    )
    return rebuilt.drop("_rings")
