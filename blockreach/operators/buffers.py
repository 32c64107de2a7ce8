"""Buffer polygons, either per geometry or dissolved by group.

Boundaries are accurate to 0.25% of the buffer distance (2 m at 800 m) and have rounded corners. Counting does not
require buffers: the distance joins are exact and cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    inline,
    posexplode,
    rint,
    sort_array,
    xxhash64,
)

from blockreach.functions.batches import (
    MAX_ELEMENTS_PER_SLICE,
    with_optimizer_barrier,
    apply_arrow_kernel,
    apply_arrow_kernel_sliced,
)
from blockreach.functions.chains import buffer_source_paths
from blockreach.functions.geometry import BOX_FIELDS, PARTS_TYPE
from blockreach.functions.projection import METRES
from blockreach.functions.sqltext import struct, total
from blockreach.kernels import chords, disks, touching
from blockreach.operators.graph import connected_components
from blockreach.operators.grid import with_halo_tiles
from blockreach.operators.layers import reproject, with_geometry
from blockreach.operators.segments import split_segments, path_segments
from blockreach.operators.skew import split_groups
from blockreach.session import repartition_for_tasks, materialize

# Maximum boundary error, as a fraction of the buffer distance.
BUFFER_TOLERANCE = 0.0025

_BBOX_TYPE = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
_POLYGON_TYPE = f"struct<parts: {PARTS_TYPE}, bbox: {_BBOX_TYPE}, area: double>"
_POINTS_TYPE = "array<struct<x: double, y: double>>"
_ARCS_TYPE = "array<struct<x: double, y: double, start: double, sweep: double, head: bigint, tail: bigint>>"
_TILE_SIZE_FACTOR = 12


def buffer(layer: DataFrame, distance: float, area: str | None = None) -> DataFrame:
    """Replace each geometry with its buffer polygon of ``distance`` metres, without a shuffle.

    Unusable geometries become null. ``area`` optionally names an output column for the polygon's area.
    """
    _require_positive(distance)
    paths = reproject(layer).withColumn(
        "_paths", with_optimizer_barrier(buffer_source_paths(distance))
    )
    polygon = apply_arrow_kernel(
        disks.buffer_paths, _POLYGON_TYPE, "_paths", distance=distance
    )
    return _as_layer(paths.withColumn("_polygon", polygon).drop("_paths"), area)


def filter_by_buffer_intersection(
    layer: DataFrame, distance: float, polylines_col: str, is_polygon_col: str
) -> DataFrame:
    """Keep rows whose buffer intersects a second geometry, given by ``polylines_col`` (metres) and ``is_polygon_col``.

    The buffer polygon is the same one that ``buffer`` returns, but is not included in the output.
    """
    _require_positive(distance)
    paths = reproject(layer).withColumn(
        "_paths", with_optimizer_barrier(buffer_source_paths(distance))
    )
    intersects = apply_arrow_kernel(
        touching.buffer_touches,
        "boolean",
        "_paths",
        polylines_col,
        is_polygon_col,
        distance=distance,
    )
    return paths.filter(intersects).drop("_paths")


def dissolve_buffers(
    layer: DataFrame, by: str, distance: float, area: str | None = None
) -> DataFrame:
    """Buffer the geometries by ``distance`` and dissolve them into one polygon per value of ``by``.

    Disks are placed along all geometries, pruned per cell and reduced to their uncovered arcs per tile.
    Each ring is assembled from its arcs independently, and only complete rings are aggregated by group.
    """
    _require_positive(distance)
    edges = path_segments(
        reproject(layer).select(by, buffer_source_paths(distance).alias("paths")),
        "paths",
    )
    grid_size = disks.LATTICE * distance
    snapped = [
        (rint(col(f"{axis}1") / grid_size) * grid_size).alias(axis) for axis in "xy"
    ]
    centres = split_segments(edges, disks.SPACING * distance).select(by, *snapped)
    centres = materialize(outer_centres(centres, distance, (by,)))

    tile_size = _TILE_SIZE_FACTOR * distance
    tile_keys = (by, "tile_x", "tile_y")
    tiles = with_halo_tiles(
        centres, tile_size, 2 * chords.AREA_CORRECTION_FACTOR * distance
    )
    tiles = repartition_for_tasks(
        tiles, tiles.count() / MAX_ELEMENTS_PER_SLICE, *tile_keys
    ).groupBy(*tile_keys)
    tiles = tiles.agg(collect_list(F.struct("x", "y")).alias("centres"))
    arcs = tiles.withColumn(
        "arc",
        explode(
            apply_arrow_kernel_sliced(
                disks.outline_arcs, _ARCS_TYPE, "centres", distance=distance
            )
        ),
    )
    for axis in "xy":
        arcs = arcs.filter(floor(col("arc")[axis] / tile_size) == col(f"tile_{axis}"))
    arcs = materialize(arcs.select(by, "arc"))
    rings = repartition_for_tasks(
        _with_ring_numbers(arcs, by), arcs.count() / MAX_ELEMENTS_PER_SLICE, by, "ring"
    ).groupBy(by, "ring")
    rings = rings.agg(sort_array(collect_list("arc")).alias("arcs"))
    rings = rings.select(
        by,
        apply_arrow_kernel_sliced(
            chords.join_arcs, _POLYGON_TYPE, "arcs", distance=distance
        ).alias("ring"),
    )
    polygon = struct(
        parts="flatten(sort_array(collect_list(ring.parts)))",
        bbox=struct(
            **{field: f"{field[1:]}(ring.bbox.{field})" for field in BOX_FIELDS}
        ),
        area=total("sort_array(collect_list(ring.area))"),
    )
    return _as_layer(rings.groupBy(by).agg(expr(polygon).alias("_polygon")), area)


def outer_centres(
    points: DataFrame, distance: float, by: tuple[str, ...] = ()
) -> DataFrame:
    """Prune the points (``x``, ``y``) to a small subset whose disks cover exactly the same area as the full set."""
    cell_cols = {
        f"cell_{axis}": floor(col(axis) / (disks.CELL * distance)) for axis in "xy"
    }
    binned = materialize(points.select(*by, "x", "y").distinct()).withColumns(cell_cols)
    salted = split_groups(binned, [*by, *cell_cols], ["x", "y"])
    group_keys = (*by, *cell_cols, "piece")
    cells = repartition_for_tasks(
        salted, binned.count() / MAX_ELEMENTS_PER_SLICE, *group_keys
    ).groupBy(*group_keys)
    cells = cells.agg(collect_list(F.struct("x", "y")).alias("items"))
    return cells.select(
        *by,
        inline(
            apply_arrow_kernel_sliced(
                disks.outer_centres, _POINTS_TYPE, "items", distance=distance
            )
        ),
    )


def _with_ring_numbers(arcs: DataFrame, by: str) -> DataFrame:
    """Assign arcs that share an endpoint to one ``ring``. A group's rare dangling endpoints are all linked together."""
    head, tail = (xxhash64(by, f"arc.{endpoint}") for endpoint in ("head", "tail"))
    edges = arcs.select(
        head.alias("source"), tail.alias("target"), col("arc.x").alias("place")
    )
    endpoints = arcs.select(
        xxhash64(by).alias("target"),
        posexplode(array(head, tail)).alias("end", "source"),
    )
    dangling = (
        endpoints.groupBy("source", "target")
        .agg(expr("2 * sum(end) != count(*) AS loose"))
        .filter("loose")
    )
    rings = connected_components(
        edges.unionByName(dangling.selectExpr("source", "target", "0D AS place"))
    )
    return (
        arcs.withColumn("node", head)
        .join(rings, "node", "left")
        .withColumn("ring", coalesce("component", "node"))
    )


def _require_positive(distance: float) -> None:
    if not 0 < distance < float("inf"):
        raise ValueError(
            f"the buffer distance must be finite and positive, got {distance}"
        )


def _as_layer(df: DataFrame, area: str | None) -> DataFrame:
    geometry = expr(
        "if(_polygon IS NULL, NULL, struct('polygon' AS kind, _polygon.parts, _polygon.bbox))"
    )
    layer = with_geometry(df, geometry, METRES)
    return (layer.withColumn(area, col("_polygon.area")) if area else layer).drop(
        "_polygon"
    )
