"""Count the amenities near blocks or any other sites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from blockreach.functions.chains import part_polylines
from blockreach.functions.sqltext import quoted
from blockreach.operators.buffers import BUFFER_TOLERANCE, filter_by_buffer_intersection
from blockreach.operators.layers import deduplicate_shapes, reproject, union_layers
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import (
    sum_by_radius,
    sum_inner_and_list_outer,
    sum_within,
)
from blockreach.session import materialize

# Default catchment radius in metres: about a ten-minute walk.
WALKING_DISTANCE_M = 800.0


def build_indicator_layer(
    layers: Mapping[str, DataFrame], keep: Sequence[str] = ()
) -> DataFrame:
    """Union named layers, with one indicator column per name that is 1 for that layer's rows and 0 otherwise."""
    if not layers:
        raise ValueError("name at least one layer to count")
    flagged = [
        layer.select(
            *keep,
            "geometry",
            *[lit(int(name == layer_name)).alias(name) for name in layers],
        )
        for layer_name, layer in layers.items()
    ]
    return union_layers(flagged)


def sum_weights_by_shape(
    features: DataFrame, weight_cols: Sequence[str], by: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate features to one row per usable geometry, summing their weights."""
    return deduplicate_shapes(
        features, *[F.sum(quoted(name)).alias(name) for name in weight_cols], by=by
    )


def sum_weights_within(
    sites: DataFrame,
    key: str,
    features: DataFrame,
    weight_cols: Sequence[str],
    distance: float,
) -> DataFrame:
    """Return the key and summed feature weights of each site that has features within ``distance``."""
    return sum_within(
        sites.select(key, "geometry"),
        sum_weights_by_shape(features, weight_cols),
        distance,
        [key],
        weight_cols,
    )


def attach_counts(df: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Left-join counts on a unique key, filling unmatched rows with zeros."""
    return df.join(counts, key, "left").fillna(
        0, [quoted(name) for name in counts.columns if name != key]
    )


def count_within(
    sites: DataFrame,
    key: str,
    layers: Mapping[str, DataFrame],
    distance: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Add one column per named layer to ``sites``, counting its rows within ``distance`` of the site's geometry.

    All layers are counted in one spatial join.
    """
    return attach_counts(
        sites,
        sum_weights_within(
            sites, key, build_indicator_layer(layers), list(layers), distance
        ),
        key,
    )


def count_by_code(
    sites: DataFrame,
    key: str,
    code_col: str,
    layers: Mapping[str, DataFrame],
    distance: float,
    at_least_one: bool,
) -> DataFrame:
    """Compute ``totals_by_code`` of the counts within ``distance``, carrying each site's code through the spatial join.

    Every site contributes the minimum count and matched sites add the remainder, which avoids a join back to the sites.
    """
    names = list(layers)
    min_count = int(at_least_one)
    sites = sites.select(key, code_col, "geometry")
    sites_with_code = sites.filter(isnotnull(code_col))
    matched = sum_within(
        sites_with_code,
        sum_weights_by_shape(build_indicator_layer(layers), names),
        distance,
        [key, code_col],
        names,
    )
    extra_counts = [greatest(col(quoted(name)) - min_count, lit(0)) for name in names]
    base_counts = [
        (isnotnull(code_col).cast("bigint") * min_count).alias(name) for name in names
    ]
    counts = sites.select(code_col, lit(1).alias("block_rows"), *base_counts).union(
        matched.select(code_col, lit(0), *extra_counts)
    )
    return counts.groupBy(code_col).agg(
        *[F.sum(quoted(name)).alias(name) for name in ("block_rows", *names)]
    )


def count_intersecting_buffers(
    sites: DataFrame, key: str, layers: Mapping[str, DataFrame], distance: float
) -> DataFrame:
    """Add to each site the number of each layer's rows that intersect the polygon that ``buffer`` builds for it.

    The buffer boundary stays within a narrow tolerance band around the distance, so one distance join resolves all
    pairs except the roughly 1% in that band. For those, the polygon is built and tested in place, and never shuffled.
    """
    names = list(layers)
    tolerance = BUFFER_TOLERANCE * distance
    projected = reproject(sites.select(key, "geometry"))
    features = sum_weights_by_shape(build_indicator_layer(layers), names).withColumn(
        "_feature", monotonically_increasing_id()
    )
    features = materialize(features)
    matches = materialize(
        sum_inner_and_list_outer(
            projected,
            features,
            distance - tolerance,
            distance + tolerance,
            key,
            "_feature",
            names,
        )
    )
    intersecting = _filter_pairs_by_buffer(
        projected, matches.filter("_feature IS NOT NULL"), features, key, distance
    )
    pairs = matches.filter("_feature IS NULL").unionByName(intersecting)
    return attach_counts(
        sites,
        pairs.groupBy(key).agg(*[F.sum(quoted(name)).alias(name) for name in names]),
        key,
    )


def _filter_pairs_by_buffer(
    sites: DataFrame, pairs: DataFrame, features: DataFrame, key: str, distance: float
) -> DataFrame:
    """Keep the pairs whose ``_feature`` intersects the buffer polygon of their site."""
    is_polygon = col("geometry.kind") == "polygon"
    outlines = features.select(
        "_feature", part_polylines().alias("_chains"), is_polygon.alias("_solid")
    )
    joined = skew_join(
        sites.join(pairs, key),
        outlines,
        ["_feature"],
        [key],
        loads=pairs.groupBy("_feature").count(),
    )
    return filter_by_buffer_intersection(joined, distance, "_chains", "_solid").select(
        *map(quoted, pairs.columns)
    )


def count_by_radius(
    sites: DataFrame, key: str, layers: Mapping[str, DataFrame], radii: Sequence[float]
) -> DataFrame:
    """Return the key, ``radius_m`` and layer counts per site and radius, from one join. ``radii`` must be ascending."""
    names = list(layers)
    sites = sites.select(key, "geometry")
    bands = sum_by_radius(
        sites,
        sum_weights_by_shape(build_indicator_layer(layers), names),
        radii,
        [key],
        names,
    )
    rows = []
    for band, radius in enumerate(radii):
        cumulative_counts = [
            expr(f"sum(if(band <= {band}, {quoted(name)}, 0))").alias(name)
            for name in names
        ]
        rows.append(struct(lit(radius).alias("radius_m"), *cumulative_counts))
    return (
        sites.join(bands, key, "left")
        .groupBy(key)
        .agg(array(*rows).alias("rows"))
        .select(key, inline("rows"))
    )


def find_unmatched_sites(
    sites: DataFrame,
    key: str,
    features: DataFrame,
    distance: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Return the sites that have no feature within ``distance``."""
    matched = sum_weights_within(
        sites, key, build_indicator_layer({"found": features}), ["found"], distance
    )
    return sites.join(matched, key, "left_anti")


def totals_by_code(
    site_counts: DataFrame,
    code_col: str,
    count_cols: Sequence[str],
    at_least_one: Sequence[str],
) -> DataFrame:
    """Aggregate by block code, returning ``block_rows`` and the sum of each count column (0 for the null code).

    In the ``at_least_one`` columns, an unmatched row counts as 1, like the null-padded row of a left join. This
    matches how the published score table has always been computed.
    """
    totals = []
    for name in count_cols:
        count = (
            greatest(quoted(name), lit(1))
            if name in at_least_one
            else col(quoted(name))
        )
        totals.append(
            F.sum(when(col(code_col).isNull(), 0).otherwise(count)).alias(name)
        )
    return site_counts.groupBy(code_col).agg(F.count("*").alias("block_rows"), *totals)
