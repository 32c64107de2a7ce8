"""Approximate amenity counts for large catchments, with a runtime independent of the number of matching pairs."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    hypot,
    monotonically_increasing_id,
    rint,
)

from blockreach.functions import geometry as geo
from blockreach.functions.chains import buffer_source_paths
from blockreach.functions.projection import METRES
from blockreach.functions.sqltext import double, let
from blockreach.operators.counts import (
    attach_counts,
    build_indicator_layer,
    sum_weights_by_shape,
)
from blockreach.operators.layers import (
    reproject,
    filter_usable_geometries,
    with_geometry,
)
from blockreach.operators.segments import split_segments, path_segments
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import sum_within
from blockreach.session import materialize, spread

# Raster cell size and the maximum half-diagonal of a site eligible for raster lookup, as fractions of the slack.
_PITCH = 0.5
_SMALL_SITE = 0.8
# Cell size of the snapping grid for larger sites. The maximum snap error, half a cell diagonal, is within the slack.
_LATTICE = 1.4
_COLUMNS_PER_SWEEP = 256


def estimate_counts(
    sites: DataFrame,
    key: str,
    layers: Mapping[str, DataFrame],
    distance: float,
    slack: float,
) -> DataFrame:
    """Return each site's key and a count per layer, bounded by the exact counts at ``distance`` +/- ``slack``.

    Each feature's catchment is rasterized as a +1 and a -1 delta on every scanline it crosses. A running sum along
    the scanline gives the count at each node, and a site looks up the node nearest to its centre. Sites too large
    to approximate by one node are instead joined to the features, snapped to a grid and pre-aggregated per cell.
    """
    if not 0 < slack <= distance / 5:
        raise ValueError(
            f"the slack must be positive and at most a fifth of the distance, got {slack}"
        )
    count_cols = list(layers)
    cell_size = _PITCH * slack
    features = _with_feature_ids(
        sum_weights_by_shape(build_indicator_layer(layers), count_cols)
    )
    # Cover the worst-case error for a feature that must be counted: site size, snapping to both grids and sample spacing.
    radius = math.hypot(
        distance - slack + _SMALL_SITE * slack + cell_size / math.sqrt(2), slack / 2
    ) + cell_size / math.sqrt(8)

    is_small = (
        hypot(geo.bbox_extent("x"), geo.bbox_extent("y")) <= 2 * _SMALL_SITE * slack
    )
    usable_sites = filter_usable_geometries(reproject(sites.select(key, "geometry")))
    node_cols = [
        rint(geo.centre(axis) / cell_size).cast("long").alias(name)
        for axis, name in (("y", "line"), ("x", "col"))
    ]
    site_nodes = materialize(
        usable_sites.select(key, *node_cols, is_small.alias("small"))
    )
    lookup_nodes = site_nodes.selectExpr("line", "col", "true AS wanted")
    deltas = _rasterize_catchments(
        features, count_cols, radius, cell_size, slack
    ).unionByName(lookup_nodes, allowMissingColumns=True)
    deltas = deltas.groupBy("line", "col").agg(
        F.max("wanted").alias("wanted"), *[F.sum(n).alias(n) for n in count_cols]
    )
    scanline_window = Window.partitionBy(
        "line", floor(col("col") / _COLUMNS_PER_SWEEP)
    ).orderBy("col")
    raster = deltas.withColumns(
        {name: F.sum(name).over(scanline_window) for name in count_cols}
    ).filter("wanted")

    counts = skew_join(
        site_nodes.filter("small"), raster, ["line", "col"], [key]
    ).select(key, *count_cols)
    if not site_nodes.filter("NOT small").isEmpty():
        snapped = _with_feature_ids(
            sum_weights_by_shape(_snap_to_grid(features, _LATTICE * slack), count_cols)
        )
        counts = counts.unionByName(
            sum_within(
                snapped, usable_sites.filter(~is_small), distance, [key], count_cols
            )
        )
    return attach_counts(sites.select(key), counts, key)


def _with_feature_ids(features: DataFrame) -> DataFrame:
    return materialize(features.withColumn("feature", monotonically_increasing_id()))


def _snap_to_grid(features: DataFrame, cell_size: float) -> DataFrame:
    """Snap every vertex to the nearest grid node and drop consecutive duplicate vertices."""
    vertex = ", ".join(
        f"rint(v[{axis}] / {double(cell_size)}) * {double(cell_size)}"
        for axis in (0, 1)
    )
    part = let(
        "filter(moved, (v, i) -> NOT v <=> get(moved, i - 1))",
        moved=f"transform(part, v -> array({vertex}))",
    )
    parts = f"transform(geometry.parts, part -> {part})"
    return with_geometry(features, geo.shape("geometry.kind", parts, None), METRES)


def _rasterize_catchments(
    features: DataFrame,
    count_cols: list[str],
    radius: float,
    cell_size: float,
    spacing: float,
) -> DataFrame:
    """Return signed weights at the raster nodes where each feature's catchment starts and just past where it ends."""
    paths = spread(features, "feature").select(
        "feature", *count_cols, buffer_source_paths(radius).alias("paths")
    )
    snapped_coords = [f"rint({k}1 / {double(cell_size / 2)}) / 2 AS {k}" for k in "xy"]
    samples = (
        split_segments(path_segments(paths, "paths"), spacing)
        .selectExpr("feature", *count_cols, *snapped_coords)
        .distinct()
    )
    radius_cells = double(radius / cell_size)
    chords = samples.selectExpr(
        "*",
        f"explode(sequence(ceil(y - {radius_cells}), floor(y + {radius_cells}))) AS line",
    )
    half_chord = (
        f"sqrt(greatest({radius_cells} * {radius_cells} - pow(line - y, 2), 0D))"
    )
    chords = chords.selectExpr(
        "feature",
        *count_cols,
        "line",
        f"ceil(x - {half_chord}) AS first",
        f"floor(x + {half_chord}) AS last",
    )

    # Trim overlapping chords so that a feature is not counted twice.
    preceding_window = (
        Window.partitionBy("feature", "line")
        .orderBy("first", "last")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    disjoint_chords = chords.withColumn(
        "first", greatest("first", F.max("last").over(preceding_window) + 1)
    ).filter("first <= last")
    width = _COLUMNS_PER_SWEEP
    chunks = disjoint_chords.selectExpr(
        "*",
        f"explode(sequence(floor(first / {width}) * {width}, last, {width})) AS start",
    )
    endpoints = "array(struct(greatest(first, start) AS col, 1 AS sign), struct(last + 1 AS col, -1 AS sign))"
    deltas = chunks.selectExpr("*", f"inline({endpoints})").filter(
        f"col < start + {width}"
    )
    return deltas.select(
        "line", "col", *[(col(name) * col("sign")).alias(name) for name in count_cols]
    )
