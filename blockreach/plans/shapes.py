"""Queries that reproject, buffer, validate and transform layer geometries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    expr,
    flatten,
    lit,
)

from blockreach.functions import geometry as geo
from blockreach.functions.sqltext import total
from blockreach.jobs.catchments import write_buffers
from blockreach.operators import polygons
from blockreach.operators.buffers import buffer, dissolve_buffers
from blockreach.operators.counts import WALKING_DISTANCE_M
from blockreach.operators.faults import find_faults
from blockreach.operators.layers import (
    deduplicate_features,
    reproject,
    union_layers,
    filter_usable_geometries,
)
from blockreach.operators.overlaps import find_overlaps
from blockreach.operators.skew import null_safe_join
from blockreach.session import new_run_folder, spread
from blockreach.sources.stored import write_layer
from blockreach.sources.tables import Tables

SIMPLIFY_M = 5.0
MIN_OVERLAP_M2 = 1.0


def write_buffer_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 800 m catchment polygon of every block, and return the stored rows."""
    buffers = write_buffers(
        Tables(spark, data_dir).blocks(), new_run_folder(spark, "buffers")
    )
    return buffers.select(
        "fid",
        "mancodigo",
        "district_code",
        "sector_code",
        "dwellings",
        *_buffer_columns(),
    )


def buffer_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 800 m service area of every usable stop, park and route."""
    layers = [
        _tag_layer(layer, name, id_col)
        for name, id_col, layer in _amenities(Tables(spark, data_dir))
    ]
    features = spread(
        filter_usable_geometries(union_layers(layers)).distinct(), "layer", "feature_id"
    )
    return buffer(features, WALKING_DISTANCE_M, area="area_m2").select(
        "layer", "feature_id", *_buffer_columns()
    )


def dissolve_district_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the 800 m block buffers into one catchment per district."""
    blocks = filter_usable_geometries(Tables(spark, data_dir).blocks())
    counts = blocks.groupBy("district_code").agg(count("*").alias("block_rows"))
    buffers = dissolve_buffers(
        blocks, "district_code", WALKING_DISTANCE_M, area="area_m2"
    )
    return null_safe_join(buffers, counts, ["district_code"]).select(
        "district_code", "block_rows", *_buffer_columns()
    )


def project_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stops, parks and routes in the metric CRS, one row per id, and summarise each stored geometry."""
    folder = new_run_folder(spark, "amenities")
    stored_layers = []
    for name, id_col, layer in _amenities(Tables(spark, data_dir)):
        deduplicated = spread(
            layer.groupBy(*layer.columns).agg(count("*").alias("copies")), id_col
        )
        stored_layers.append(
            _tag_layer(
                write_layer(reproject(deduplicated), f"{folder}/{name}"),
                name,
                id_col,
                "copies",
            )
        )
    first_vertex = geo.usable_parts()[0][0]
    return union_layers(stored_layers).select(
        "layer",
        "feature_id",
        "copies",
        geo.vertex_count().alias("vertex_count"),
        first_vertex[0].alias("first_x"),
        first_vertex[1].alias("first_y"),
        "geometry.bbox.*",
    )


def geometry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per geometry error found in the block and park polygons."""
    tables = Tables(spark, data_dir)
    blocks = _tag_layer(tables.blocks(), "blocks", "fid")
    parks = _tag_layer(tables.parks(), "parks", "park_id").distinct()
    return find_faults(blocks).unionByName(find_faults(parks))


def repair_block_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocks as valid polygons with the same footprint, and return each with its polygon count and area."""
    repaired = write_layer(
        polygons.repair(Tables(spark, data_dir).blocks()),
        new_run_folder(spark, "repaired"),
    )
    return repaired.withColumn("areas", coalesce(geo.ring_areas(), array())).selectExpr(
        "fid",
        "geometry.parts AS rings",
        "size(filter(areas, area -> area > 0)) AS pieces",
        f"{total('areas')} AS area_m2",
    )


def overlapping_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of blocks that overlap by more than one square metre, such as duplicate geometries."""
    blocks = Tables(spark, data_dir).blocks().select("fid", "mancodigo", "geometry")
    return find_overlaps(blocks, "fid", MIN_OVERLAP_M2).selectExpr(
        "first.fid AS fid_a",
        "second.fid AS fid_b",
        "overlap_m2",
        "overlap_m2 / smaller_m2 AS smaller_share",
        "(first.mancodigo = second.mancodigo) IS TRUE AS same_code",
    )


def split_park_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each park into polygons by ring orientation, and return their hole counts, areas and perimeters."""
    park_polygons = polygons.split_by_orientation(
        deduplicate_features(Tables(spark, data_dir).parks(), "park_id")
    )
    net_area_sql = total(
        "transform(areas, (area, n) -> if(n = 0, abs(area), -abs(area)))"
    )
    return park_polygons.withColumn("areas", geo.ring_areas()).select(
        "park_id",
        "piece_no",
        (geo.part_count() - 1).alias("holes"),
        expr(net_area_sql).alias("area_m2"),
        geo.length().alias("perimeter_m"),
    )


def simplify_park_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the boundary of each usable park with a 5 m tolerance."""
    parks = reproject(
        filter_usable_geometries(
            deduplicate_features(Tables(spark, data_dir).parks(), "park_id")
        )
    )
    parks = parks.withColumn("vertices_before", array_size(flatten(geo.closed_rings())))
    return polygons.simplify(parks, SIMPLIFY_M).select(
        "park_id",
        geo.part_count().alias("ring_count"),
        "vertices_before",
        geo.vertex_count().alias("vertices_after"),
        col("geometry.parts").alias("rings"),
    )


def _amenities(tables: Tables) -> list[tuple[str, str, DataFrame]]:
    return [
        ("stops", "stop_id", tables.stops()),
        ("parks", "park_id", tables.parks()),
        ("routes", "route_id", tables.routes()),
    ]


def _tag_layer(layer: DataFrame, name: str, id_col: str, *extra_cols: str) -> DataFrame:
    return layer.select(
        lit(name).alias("layer"),
        col(id_col).alias("feature_id"),
        *extra_cols,
        "geometry",
    )


def _buffer_columns() -> list[Column]:
    extents = [
        geo.bbox_extent("x").alias("width_m"),
        geo.bbox_extent("y").alias("height_m"),
    ]
    return [col("geometry.parts").alias("rings"), col("area_m2"), *extents]
