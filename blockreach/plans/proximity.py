"""Proximity queries for blocks. Distances are measured from a block's boundary, not from its centre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lower, trim, try_divide, when

from blockreach.functions import geometry as geo
from blockreach.jobs import catchments
from blockreach.operators import counts, coverage
from blockreach.operators.counts import WALKING_DISTANCE_M, attach_counts, count_within
from blockreach.operators.estimates import estimate_counts
from blockreach.operators.layers import deduplicate_features, reproject, union_layers
from blockreach.operators.nearest import nearest
from blockreach.operators.polygons import even_odd_area
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import spatial_join, sum_within
from blockreach.session import materialize, new_run_folder
from blockreach.sources.tables import Tables

RADII_M = (0, 200, 400, 800, 1200)
SHORT_WALK_M = 400.0
WIDE_CATCHMENT_M = 2_000.0
PARK_KINDS = ("pocket", "local", "zonal", "linear", "regional")


def count_stops_near_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops within 800 m of each block, write the result as a layer and as CSV, and return it."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "counted-blocks")
    stored = catchments.write_blocks_with_counts(
        tables.blocks(), tables.stops(), f"{folder}/layer", f"{folder}/csv"
    )
    return stored.select(
        "fid", "mancodigo", "district_code", "sector_code", "dwellings", "sitp_count"
    )


def count_stops_on_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each block's 800 m buffer with its stop count and return the stored rows."""
    tables = Tables(spark, data_dir)
    stored = catchments.write_buffers_with_counts(
        tables.blocks(), tables.stops(), new_run_folder(spark, "counted-buffers")
    )
    return stored.select(
        "fid",
        "mancodigo",
        col("geometry.parts").alias("rings"),
        "area_m2",
        "sitp_count",
    )


def block_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join blocks to stop rows within 800 m, with distances. An unmatched block gets one row with nulls."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "mancodigo", "geometry")
    stops = tables.stops().select("stop_id", "geometry")
    return spatial_join(blocks, stops, "fid", WALKING_DISTANCE_M)


def block_park_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join blocks to deduplicated parks within 800 m, with their distance and whether they touch."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "geometry")
    parks = deduplicate_features(tables.parks(), "park_id")
    return spatial_join(blocks, parks, "fid", WALKING_DISTANCE_M, "inner").withColumn(
        "touches", col("distance_m") == 0
    )


def block_route_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join blocks to deduplicated bus routes within 800 m, with distances. An unmatched block gets nulls."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "geometry")
    routes = deduplicate_features(tables.routes(), "route_id")
    return spatial_join(blocks, routes, "fid", WALKING_DISTANCE_M)


def route_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's length and the number of blocks, dwellings and districts within 800 m."""
    tables = Tables(spark, data_dir)
    routes = reproject(deduplicate_features(tables.routes(), "route_id")).withColumn(
        "length_m", geo.length()
    )
    return _with_nearby_block_stats(routes, "route_id", tables.blocks())


def park_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each park's area, its block, dwelling and district counts within 800 m, and its area per dwelling."""
    tables = Tables(spark, data_dir)
    parks = reproject(deduplicate_features(tables.parks(), "park_id"))
    parks = parks.withColumn("area_m2", even_odd_area(geo.usable_parts()))
    stats = _with_nearby_block_stats(parks, "park_id", tables.blocks())
    return stats.withColumn(
        "m2_per_dwelling",
        when(col("dwellings") > 0, try_divide("area_m2", "dwellings")),
    )


def route_length_in_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes within 800 m of each block and sum their length in metres inside that catchment."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "geometry")
    routes = deduplicate_features(tables.routes(), "route_id")
    lengths = coverage.length_within(
        blocks, "fid", routes, WALKING_DISTANCE_M
    ).withColumnRenamed("amount", "route_m")
    return attach_counts(
        count_within(blocks, "fid", {"routes": routes}), lengths, "fid"
    ).drop("geometry")


def park_area_in_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct park count and the park area in square metres within 800 m of each block."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks().select("fid", "geometry")
    parks = deduplicate_features(tables.parks(), "park_id")
    areas = coverage.area_within(
        blocks, "fid", parks, WALKING_DISTANCE_M
    ).withColumnRenamed("amount", "park_m2")
    return attach_counts(
        count_within(blocks, "fid", {"park_count": parks}), areas, "fid"
    ).drop("geometry")


def stop_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's area and the share within 400 m of a stop. The share is null for blocks under 1 m2."""
    tables = Tables(spark, data_dir)
    blocks = tables.blocks()
    shares = coverage.share_near_points(blocks, "fid", tables.stops(), SHORT_WALK_M)
    with_shares = attach_counts(
        blocks.select("fid", even_odd_area(geo.usable_parts()).alias("area_m2")),
        shares,
        "fid",
    )
    return with_shares.select(
        "fid", "area_m2", when(col("area_m2") >= 1, col("share")).alias("covered_share")
    )


def counts_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact stop and park counts per block at five radii, to show sensitivity to the 800 m threshold."""
    tables = Tables(spark, data_dir)
    return counts.count_by_radius(
        tables.blocks(), "fid", stops_and_parks(tables), RADII_M
    )


def park_counts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parks within 800 m of each block, with one column per kind, a total and the number of kinds."""
    tables = Tables(spark, data_dir)
    kind_flags = {f"{kind}_count": park_kind().eqNullSafe(kind) for kind in PARK_KINDS}
    weights = {
        **kind_flags,
        "other_count": ~park_kind().isin(*PARK_KINDS).eqNullSafe(True),
    }
    parks = tables.parks().withColumns(
        {name: flag.cast("int") for name, flag in weights.items()}
    )
    blocks = tables.blocks()
    park_counts = counts.sum_weights_within(
        blocks, "fid", parks, list(weights), WALKING_DISTANCE_M
    )
    park_counts = attach_counts(blocks.select("fid"), park_counts, "fid")
    variety_expr = " + ".join(f"int({name} > 0)" for name in kind_flags)
    return park_counts.selectExpr(
        "*", f"{' + '.join(weights)} AS park_count", f"{variety_expr} AS variety"
    )


def nearest_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest stops and three nearest parks for each usable block, with no distance limit."""
    tables = Tables(spark, data_dir)
    stops = tables.stops().selectExpr(
        "'stops' AS layer", "stop_id AS feature_id", "geometry"
    )
    parks = tables.parks().selectExpr(
        "'parks' AS layer", "park_id AS feature_id", "geometry"
    )
    features = deduplicate_features(union_layers([stops, parks]), "feature_id", "layer")
    neighbours = nearest(tables.blocks(), "fid", features, "feature_id", "layer", k=3)
    return neighbours.select("fid", "layer", "place", "feature_id", "distance_m")


def approx_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stop and park counts within 2 km of each block, bounded by the exact counts at 1.8 km and 2.2 km."""
    tables = Tables(spark, data_dir)
    return estimate_counts(
        tables.blocks(),
        "fid",
        stops_and_parks(tables),
        WIDE_CATCHMENT_M,
        WIDE_CATCHMENT_M / 10,
    )


def stops_and_parks(tables: Tables) -> dict[str, DataFrame]:
    """Return the stop and park layers, keyed by the column names of their exact counts."""
    return {"stop_count": tables.stops(), "park_count": tables.parks()}


def park_kind() -> Column:
    """Return the ``park_kind`` column, trimmed and lowercased."""
    return lower(trim("park_kind"))


def _with_nearby_block_stats(
    features: DataFrame, key: str, blocks: DataFrame
) -> DataFrame:
    """Return each feature's attributes with the ``block_rows``, ``dwellings`` and ``districts`` within 800 m."""
    features = materialize(features.withColumn("shape", geo.geometry_fingerprint()))
    sum_columns = ["block_rows", "dwellings"]
    min_key = F.min(key).alias("first")
    distinct_geometries = features.groupBy("geometry").agg(min_key)
    blocks = blocks.selectExpr(
        "fid", "district_code", "1 AS block_rows", "dwellings", "geometry"
    )
    district_sums = sum_within(
        blocks,
        distinct_geometries,
        WALKING_DISTANCE_M,
        ["first", "district_code"],
        sum_columns,
    )
    district_count = count_distinct("district_code").alias("districts")
    stats = district_sums.groupBy("first").agg(
        *[F.sum(name).alias(name) for name in sum_columns], district_count
    )
    stats = materialize(features.groupBy("shape").agg(min_key).join(stats, "first"))
    joined = skew_join(features.drop("geometry"), stats, ["shape"], [key])
    return joined.drop("shape", "first").fillna(0, [*sum_columns, "districts"])
