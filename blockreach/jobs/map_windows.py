"""Write spatially clustered layers and run batched map window queries against them."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from blockreach.functions import geometry as geo
from blockreach.functions.geometry import BOX_FIELDS
from blockreach.functions.projection import METRES, get_valid_bounds
from blockreach.functions.sqltext import quoted
from blockreach.operators.layers import (
    deduplicate_features,
    union_layers,
    with_geometry,
)
from blockreach.operators.spatial_join import pairs_within
from blockreach.session import materialize, run_concurrently
from blockreach.sources.clustered import (
    covering_filter,
    read_intersecting,
    write_clustered,
)

_CELL_SIZE_M = 1_000.0


def write_clustered_layers(
    layers: Mapping[str, DataFrame], folder: str
) -> dict[str, str]:
    """Write each layer in full, in metres, under ``folder`` and return the locations. Overwrites existing layers."""
    locations = {name: f"{folder}/{name}" for name in layers}
    writes = [
        functools.partial(write_clustered, layers[name], location)
        for name, location in locations.items()
    ]
    run_concurrently(next(iter(layers.values())).sparkSession, *writes)
    return locations


def query_windows(windows: DataFrame, layers: Mapping[str, str]) -> DataFrame:
    """Return the distinct ``layer`` and ``feature_id`` of the features that intersect each ``window_no``.

    ``windows`` has inclusive bounds ``xmin``, ``ymin``, ``xmax`` and ``ymax`` in metres. Windows with null or inverted
    bounds match nothing. ``layers`` maps names to stored layers, whose first column is the feature id. The
    intersection test is exact, so holes and gaps between paths do not match. ``wholly_inside`` is true if the window
    contains every vertex of the feature.
    """
    window_polygons = materialize(_windows_to_polygons(windows))
    areas = window_polygons.select("geometry.bbox")
    cover = covering_filter(areas)
    reads = [
        functools.partial(_read_window_features, name, location, areas, cover)
        for name, location in layers.items()
    ]
    features = deduplicate_features(
        union_layers(run_concurrently(windows.sparkSession, *reads)),
        "feature_id",
        "layer",
    )
    features = features.withColumns(
        {"shape": geo.geometry_fingerprint(), "box": col("geometry.bbox")}
    )
    matches = pairs_within(
        features,
        window_polygons.withColumn("frame", col("geometry.bbox")),
        0.0,
        _CELL_SIZE_M,
    )
    is_contained = " AND ".join(
        f"box.{axis}min >= frame.{axis}min AND box.{axis}max <= frame.{axis}max"
        for axis in "xy"
    )
    return matches.groupBy("window_no", "layer", "feature_id").agg(
        expr(f"bool_and({is_contained}) AS wholly_inside")
    )


def _read_window_features(
    name: str, location: str, areas: DataFrame, cover: Column
) -> DataFrame:
    layer = read_intersecting(areas.sparkSession, location, areas, cover)
    return layer.select(
        lit(name).alias("layer"),
        col(quoted(layer.columns[0])).alias("feature_id"),
        "geometry",
    )


def _windows_to_polygons(windows: DataFrame) -> DataFrame:
    """Convert valid windows to a polygon layer, clipped well outside the mapped area to avoid infinite bounds."""
    west, _, east, _ = get_valid_bounds(METRES)
    low = lit(2 * west - east)
    high = lit(2 * east - west)
    bounds = windows.select(
        "window_no", *[col(field).cast("double") for field in BOX_FIELDS]
    ).dropna(subset=BOX_FIELDS)
    valid = bounds.filter("xmin <= xmax AND ymin <= ymax")
    clipped = valid.withColumns(
        {field: least(greatest(field, low), high) for field in BOX_FIELDS}
    )
    ring = "array(array(xmin, ymin), array(xmin, ymax), array(xmax, ymax), array(xmax, ymin))"
    return with_geometry(
        clipped, geo.shape("'polygon'", f"array({ring})", None), METRES
    ).drop(*BOX_FIELDS)
