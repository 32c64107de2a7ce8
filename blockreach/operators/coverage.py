"""Measure line length and area, rather than feature counts, within a distance of each site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when

from blockreach.functions.batches import apply_arrow_kernel, apply_arrow_kernel_sliced
from blockreach.functions.chains import buffer_source_paths
from blockreach.functions.edges import farthest_corner_sql
from blockreach.functions.sqltext import double, struct
from blockreach.kernels import segments as kernel
from blockreach.operators import segments as seg
from blockreach.operators.buffers import outer_centres
from blockreach.operators.grid import join_by_bbox
from blockreach.operators.layers import reproject, filter_usable_geometries
from blockreach.operators.skew import collect_batches
from blockreach.session import materialize, spread

_SEGMENTS_PER_BUNDLE = 500
_STRIPS_PER_SITE = 128
_BUNDLE_BBOX = struct(
    xmin="min(least(x1, x2))",
    ymin="min(least(y1, y2))",
    xmax="max(greatest(x1, x2))",
    ymax="max(greatest(y1, y2))",
)


def length_within(
    sites: DataFrame, key: str, lines: DataFrame, distance: float
) -> DataFrame:
    """Return each site's exact line length (m) within ``distance`` as ``amount``. Sites with none may be omitted."""
    tile_size = distance / 4
    return _sum_segment_weights_within(
        sites, key, seg.line_segments(lines, tile_size), distance, tile_size
    )


def area_within(
    sites: DataFrame, key: str, polygons: DataFrame, distance: float
) -> DataFrame:
    """Return the area of the polygons' union within ``distance`` of each site as ``amount``, in square metres.

    Area is measured in strips, so the catchment boundary is accurate to 0.25% of the distance (2 m at 800 m).
    """
    tile_size = distance / 4
    return _sum_segment_weights_within(
        sites,
        key,
        seg.dissolve_to_strips(polygons, distance / 200, tile_size),
        distance,
        tile_size,
    )


def share_near_points(
    sites: DataFrame, key: str, points: DataFrame, distance: float
) -> DataFrame:
    """Return the ``share`` of each polygon site's area within ``distance`` of any point, accurate to about 0.01.

    Sites far from all points are omitted. Only sites on the boundary of the covered area are split into strips.
    """
    sites = filter_usable_geometries(reproject(sites.select(key, "geometry")))
    nearby_points = _collect_nearby_points(sites, key, points, distance)
    boundary_sites = spread(sites.join(nearby_points.filter("NOT whole"), key), key)
    strips = seg.polygons_to_strips(
        boundary_sites, _STRIPS_PER_SITE, tallest=distance / 100
    )
    strip = array(F.struct(*seg.ENDPOINT_COLUMNS, "weight"))
    covered_area = apply_arrow_kernel(
        kernel.weight_in_reach, "double", "paths", strip, distance=distance
    )
    strips = strips.withColumn("covered", covered_area)
    shares = strips.groupBy(key).agg(
        expr("round(sum(covered) / sum(weight), 9) AS share")
    )
    return (
        nearby_points.filter("whole")
        .select(key, lit(1.0).alias("share"))
        .unionByName(shares)
    )


def _collect_nearby_points(
    sites: DataFrame, key: str, points: DataFrame, distance: float
) -> DataFrame:
    """Flag sites fully covered by one point's disk as ``whole``; for the rest, collect nearby points as ``paths``.

    Points with redundant disks are pruned first, so the list stays short even next to a terminal with many points.
    """
    coords = filter_usable_geometries(reproject(points)).selectExpr(
        "geometry.bbox.xmin AS x", "geometry.bbox.ymin AS y"
    )
    disks = outer_centres(coords, distance).selectExpr(
        f"{struct(xmin='x', ymin='y', xmax='x', ymax='y')} AS bbox"
    )
    pairs = join_by_bbox(sites.select(key, "geometry.bbox"), disks, distance, "0")
    nearby_points = pairs.groupBy(key).agg(
        expr(
            f"bool_or({farthest_corner_sql('a_', 'b_xmin', 'b_ymin')} <= {double(distance**2)}) AS whole"
        ),
        expr("collect_list(array_repeat(array(b_xmin, b_ymin), 2)) AS paths"),
    )
    return materialize(
        nearby_points.withColumn("paths", expr("if(whole, NULL, paths)"))
    )


def _sum_segment_weights_within(
    sites: DataFrame, key: str, segments: DataFrame, distance: float, tile_size: float
) -> DataFrame:
    """Sum segment weights per catchment, batched by tile. Interior batches add their total; others are clipped exactly."""
    tile_cols = {
        f"tile_{axis}": expr(f"floor(({axis}1 + {axis}2) / {double(2 * tile_size)})")
        for axis in "xy"
    }
    tiled = materialize(segments).withColumns(tile_cols)
    segment = F.struct(*seg.ENDPOINT_COLUMNS, "weight")
    aggregates = (F.sum("weight").alias("total"), expr(_BUNDLE_BBOX).alias("bbox"))
    batches = collect_batches(
        tiled, list(tile_cols), segment, *aggregates, size=_SEGMENTS_PER_BUNDLE
    )
    batches = batches.select(
        "bbox",
        apply_arrow_kernel_sliced(kernel.pack, "binary", "items").alias("items"),
        "total",
    )

    first_vertex = [
        col("geometry.parts")[0][0][i].alias(axis) for i, axis in enumerate("xy")
    ]
    sites = filter_usable_geometries(reproject(sites)).select(
        key,
        "geometry.bbox",
        *first_vertex,
        buffer_source_paths(distance).alias("paths"),
    )
    pairs = join_by_bbox(sites, batches, distance, "length(items)")
    needs_clipping = expr(
        f"{farthest_corner_sql('b_', 'x', 'y')} > {double(distance**2)}"
    )
    inputs = (when(needs_clipping, col(name)) for name in ("paths", "items"))
    clipped_weight = apply_arrow_kernel(
        kernel.packed_weight_in_reach, "double", *inputs, distance=distance
    )
    amounts = pairs.select(
        key,
        when(needs_clipping, clipped_weight).otherwise(col("total")).alias("amount"),
    )
    return amounts.groupBy(key).agg(F.sum("amount").alias("amount"))
