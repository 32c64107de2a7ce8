"""Compute exact sums over the points within a radius, without generating all pairs inside a dense cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, ceil, coalesce, col, expr, floor, lit

from blockreach.functions.edges import farthest_corner_sql
from blockreach.functions.sqltext import double, square, struct
from blockreach.operators.grid import join_by_bbox
from blockreach.operators.skew import collect_batches, skew_join
from blockreach.operators.spatial_join import RESOLUTION_M

_MAX_SPARSE_POINTS = 32
_POINTS_PER_BATCH = 2_000


def sum_near_points(
    sites: DataFrame,
    points: DataFrame,
    radius: float,
    by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum ``value_cols`` over the points within ``radius`` of each site, grouped by columns of either side.

    Both sides have ``x`` and ``y`` in metres. Points are joined in batches, which have a smaller extent in dense
    areas. A batch entirely within a site's radius contributes its pre-aggregated totals, and only batches on the
    boundary are exploded. ``points`` is read several times.
    """
    search_radius = radius + RESOLUTION_M / 2
    sites_with_bbox = sites.selectExpr(
        "*", f"{struct(xmin='x', ymin='y', xmax='x', ymax='y')} AS bbox"
    )
    batches = _batch_points(
        points, radius, [name for name in by if name not in sites.columns], value_cols
    )
    pairs = join_by_bbox(
        sites_with_bbox,
        batches,
        search_radius,
        f"{32 + 8 * len(value_cols)} * size(items)",
    )

    is_contained = (
        f"{farthest_corner_sql('b_', 'x', 'y')} <= {double(search_radius**2)}"
    )
    aggregate_point = struct(x="x", y="y", **{name: name for name in value_cols})
    exploded = pairs.selectExpr(
        "*", f"explode(if({is_contained}, array({aggregate_point}), items)) AS point"
    )
    within_radius = exploded.filter(
        f"{square('point.x - x')} + {square('point.y - y')} <= {double(search_radius**2)}"
    )
    return within_radius.groupBy(*by).agg(
        *[F.sum(f"point.{name}").alias(name) for name in value_cols]
    )


def _batch_points(
    points: DataFrame, radius: float, by: list[str], value_cols: Sequence[str]
) -> DataFrame:
    """Batch points by grid cell, subdividing a dense cell of m points into about m^(2/3) subcells."""
    gridded = points.withColumns(
        {f"cell_{axis}": floor(col(axis) / radius) for axis in "xy"}
    )
    dense_cells = (
        gridded.groupBy("cell_x", "cell_y")
        .count()
        .filter(col("count") > _MAX_SPARSE_POINTS)
    )
    divisions = ceil(cbrt(coalesce("count", lit(1))))
    subcell_cols = {
        f"square_{axis}": floor(col(axis) / radius * divisions) for axis in "xy"
    }
    subdivided = skew_join(
        gridded, dense_cells, ["cell_x", "cell_y"], ["x", "y"]
    ).withColumns(subcell_cols)

    bbox = expr(
        struct(xmin="min(x)", ymin="min(y)", xmax="max(x)", ymax="max(y)")
    ).alias("bbox")
    keys = [*by, "cell_x", "cell_y", *subcell_cols]
    totals = [F.sum(name).alias(name) for name in value_cols]
    batches = collect_batches(
        subdivided,
        keys,
        F.struct("x", "y", *value_cols),
        bbox,
        *totals,
        size=_POINTS_PER_BATCH,
    )
    return batches.select(*by, "items", "bbox", *value_cols)
