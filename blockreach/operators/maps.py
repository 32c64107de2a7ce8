"""Export polygon layers to web map formats: GeoJSON features and vector tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from blockreach.functions import geometry as geo
from blockreach.functions.batches import (
    MAX_ELEMENTS_PER_SLICE,
    apply_arrow_kernel,
    apply_arrow_kernel_sliced,
)
from blockreach.functions.documents import to_document
from blockreach.functions.projection import EPSG_WGS84, METRES, project_parts_sql
from blockreach.functions.sqltext import let
from blockreach.kernels import mvt
from blockreach.operators.layers import (
    deduplicate_shapes,
    reproject,
    filter_usable_geometries,
)
from blockreach.operators.polygons import repair
from blockreach.session import repartition_for_tasks, materialize, spread

_TILE_KEYS = ("zoom", "tile_x", "tile_y")
_SQUARES_PER_SIDE = 64
_MAX_EDGE_LENGTH_M = 5_000


def with_geojson(polygons: DataFrame, key: str, properties: Sequence[str]) -> DataFrame:
    """Reproject the usable polygons to WGS 84 and add each one's GeoJSON Feature as ``feature_json``."""
    feature = to_document(
        lit("Feature").alias("type"),
        col(key).alias("id"),
        struct(*properties).alias("properties"),
        struct(
            lit("Polygon").alias("type"), geo.closed_rings().alias("coordinates")
        ).alias("geometry"),
    )
    return reproject(filter_usable_geometries(polygons), EPSG_WGS84).withColumn(
        "feature_json", feature
    )


def build_vector_tiles(
    polygons: DataFrame,
    layer_name: str,
    label: str,
    measures: Sequence[str],
    overview_zooms: Sequence[int],
    detail_zooms: Sequence[int],
) -> DataFrame:
    """Build an MVT tile pyramid with one complete tile per XYZ address, each with a layer named ``layer_name``.

    Detail tiles contain the deduplicated, clipped polygons; any that is too small or thin to be visible is rendered
    as a pixel. Overview tiles contain a 64 by 64 grid of squares instead, so their size does not grow with the data.
    Every feature has a ``rows`` count and the means of ``measures``. Polygon features also have their ``label``.
    """
    aggregates = {"rows": count("*")}
    for measure in measures:
        aggregates |= {
            f"sum_{measure}": F.sum(measure),
            f"count_{measure}": count(measure),
        }
    shapes = deduplicate_shapes(
        polygons,
        F.min(label).alias(label),
        *[agg.alias(name) for name, agg in aggregates.items()],
    )
    points = array(
        array(array(geo.centre("x"), geo.centre("y")), col("geometry.parts")[0][0])
    )
    shapes = repair(spread(shapes, "geometry.bbox").withColumn("points", points))
    outline = geo.shape("'polygon'", _web_mercator_sql(_densify_edges_sql()), None)
    centre, anchor = (expr(_web_mercator_sql("points"))[0][i] for i in (0, 1))
    shapes = shapes.withColumns(
        {"middle": centre, "anchor": anchor, "outline": outline}
    )
    shapes = materialize(shapes.drop("geometry", "points"))

    squares = _build_overview_squares(shapes, list(aggregates), overview_zooms)
    features = _build_detail_features(shapes, detail_zooms).unionByName(
        squares, allowMissingColumns=True
    )
    means = [
        F.round(try_divide(f"sum_{measure}", f"count_{measure}"), 2).alias(measure)
        for measure in measures
    ]
    encoded_geometry = apply_arrow_kernel(
        mvt.draw_polygons, "binary", "parts", "anchor", *_TILE_KEYS
    ).alias("drawing")
    features = materialize(
        features.select(*_TILE_KEYS, "rows", label, *means, encoded_geometry)
    ).filter("length(drawing) > 0")
    feature = struct("drawing", label, "rows", *measures)
    tiles = features.groupBy(*_TILE_KEYS).agg(
        collect_list(feature).alias("items"), F.sum("rows").alias("rows")
    )
    return repartition_for_tasks(
        tiles.withColumn("_address", xxhash64(*_TILE_KEYS)),
        features.count() / MAX_ELEMENTS_PER_SLICE,
        "_address",
    ).select(
        *_TILE_KEYS,
        array_size("items").alias("features"),
        "rows",
        apply_arrow_kernel_sliced(
            mvt.pack_tiles, "binary", sort_array("items"), layer=layer_name
        ).alias("tile"),
    )


def _densify_edges_sql() -> str:
    """Return SQL that densifies the closed rings' long edges, which are not straight in Web Mercator."""
    num_segments = f"greatest(ceil(hypot(next[0] - v[0], next[1] - v[1]) / {_MAX_EDGE_LENGTH_M}), 1)"
    point = ", ".join(
        f"v[{axis}] + (next[{axis}] - v[{axis}]) * n / pieces" for axis in (0, 1)
    )
    points = f"transform(sequence(0, pieces - 1), n -> array({point}))"
    edge = let(points, next="coalesce(get(ring, i + 1), v)", pieces=num_segments)
    bbox_diagonal = "hypot(geometry.bbox.xmax - geometry.bbox.xmin, geometry.bbox.ymax - geometry.bbox.ymin)"
    rings = (
        f"transform(geometry.parts, ring -> flatten(transform(ring, (v, i) -> {edge})))"
    )
    return f"if({bbox_diagonal} > {_MAX_EDGE_LENGTH_M}, {rings}, geometry.parts)"


def _web_mercator_sql(parts: str) -> str:
    """Return SQL that projects parts from metres to Web Mercator, normalised to [0, 1] with x east and y south."""
    vertex = "array(v[0] / 360 + 0.5D, 0.5D - asinh(tan(radians(v[1]))) / (2 * pi()))"
    return f"transform({project_parts_sql(parts, METRES, EPSG_WGS84)}, part -> transform(part, v -> {vertex}))"


def _explode_zoom_levels(zooms: Sequence[int]) -> Column:
    return explode(lit(list(zooms)).cast("array<int>"))


def _build_detail_features(shapes: DataFrame, zooms: Sequence[int]) -> DataFrame:
    tiled = shapes.withColumn("zoom", _explode_zoom_levels(zooms))
    for i, axis in enumerate("xy"):
        bounds = (
            f"least(outline.bbox.{axis}min, anchor[{i}])",
            f"greatest(outline.bbox.{axis}max, anchor[{i}])",
        )
        first_tile, last_tile = (f"floor({bound} * pow(2, zoom))" for bound in bounds)
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
    return tiled.withColumn("parts", col("outline.parts")).drop("outline", "middle")


def _build_overview_squares(
    shapes: DataFrame, sum_columns: Sequence[str], zooms: Sequence[int]
) -> DataFrame:
    squares_per_axis = f"({_SQUARES_PER_SIDE} * pow(2, zoom))"
    square_keys = [
        expr(f"floor(middle[{i}] * {squares_per_axis}) AS {axis}")
        for i, axis in enumerate("xy")
    ]
    squares = shapes.withColumn("zoom", _explode_zoom_levels(zooms)).groupBy(
        "zoom", *square_keys
    )
    clockwise_offsets = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    corners = ", ".join(
        f"array((x + {dx}) / {squares_per_axis}, (y + {dy}) / {squares_per_axis})"
        for dx, dy in clockwise_offsets
    )
    tile_coords = [f"{axis} DIV {_SQUARES_PER_SIDE} AS tile_{axis}" for axis in "xy"]
    totals = squares.agg(*[F.sum(name).alias(name) for name in sum_columns])
    features = totals.selectExpr(
        "zoom", *tile_coords, f"array(array({corners})) AS parts", *sum_columns
    )
    return features.withColumn("anchor", col("parts")[0][0])
