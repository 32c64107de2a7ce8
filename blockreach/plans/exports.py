"""Queries that export the blocks for desktop GIS tools, web maps and other coordinate reference systems."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    lit,
    transform,
    when,
    zip_with,
)

from blockreach.functions import geometry as geo
from blockreach.functions.datums import Ellipsoid, Helmert
from blockreach.functions.projection import (
    EPSG_MAGNA_SIRGAS,
    EPSG_WEB_MERCATOR,
    CoordinateSystem,
    Crs,
    TransverseMercator,
)
from blockreach.jobs import catchments, exchange, map_windows
from blockreach.jobs.catchments import BLOCK_LAYER_NAME
from blockreach.operators import maps
from blockreach.operators.layers import attribute_columns, get_crs, reproject
from blockreach.operators.master import STORED_SCORES, with_stored_scores
from blockreach.session import materialize, new_run_folder, run_concurrently
from blockreach.sources.geopackage import read_geopackages, write_geopackages
from blockreach.sources.stored import read_layer, write_documents, write_table
from blockreach.sources.tables import Tables

OVERVIEW_ZOOMS = range(6, 13)
DETAIL_ZOOMS = range(13, 15)
# Bounding boxes of the map windows to query: xmin, ymin, xmax and ymax in metres.
MAP_WINDOWS = [
    (1_001_500, 1_001_500, 1_002_500, 1_002_500),
    (1_002_000, 1_002_000, 1_005_000, 1_004_000),
    (1_006_000, 1_006_500, 1_008_000, 1_007_500),
    (1_015_000, 1_015_500, 1_018_000, 1_017_500),
]
# Projected CRS of a legacy survey, based on the International 1924 ellipsoid.
OLD_SURVEY = CoordinateSystem(
    Ellipsoid(6_378_388.0, 297.0),
    Helmert(
        translation=(-221.9, -274.1, 397.6),
        rotation=(13.6e-6, -2.2e-6, -13.6e-6),
        scale=1.0000022,
    ),
    TransverseMercator(
        latitude=4.0,
        longitude=-75.0,
        scale=0.9996,
        false_easting=2e6,
        false_northing=2e6,
    ),
)


def export_block_geopackages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocks to GeoPackage files by district, read them back and return attributes and geometry metrics."""
    folder = new_run_folder(spark, "geopackages")
    write_geopackages(
        Tables(spark, data_dir).blocks(),
        folder,
        BLOCK_LAYER_NAME,
        key="fid",
        by="district_code",
    )
    stored = read_geopackages(spark, folder, BLOCK_LAYER_NAME)
    return stored.select(
        *attribute_columns(stored),
        lit(get_crs(stored)).alias("srid"),
        geo.part_count().alias("ring_count"),
        geo.vertex_count().alias("vertex_count"),
        geo.length().alias("perimeter_m"),
        "geometry.bbox.xmin",
        "geometry.bbox.ymin",
    )


def deliver_geopackage_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export blocks with stop counts and their buffers as two GeoPackage layers, then read back and measure both."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "delivery")
    layer_names = catchments.export_geopackages(tables.blocks(), tables.stops(), folder)
    blocks = _measure_stored_polygons(
        spark, folder, layer_names[0], "mancodigo", "sitp_count"
    )
    return blocks.join(
        _measure_stored_polygons(spark, folder, layer_names[1]).selectExpr(
            "fid", "area_m2 AS buffer_m2"
        ),
        "fid",
    )


def scan_geopackage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all blocks to GeoPackage and scan for those with a code and 40+ dwellings outside district 00001."""
    folder = new_run_folder(spark, "scan")
    predicate = "dwellings >= 40 AND district_code != '00001' AND mancodigo IS NOT NULL"
    write_geopackages(
        Tables(spark, data_dir).blocks(), folder, BLOCK_LAYER_NAME, key="fid"
    )
    filtered = read_geopackages(
        spark,
        folder,
        BLOCK_LAYER_NAME,
        predicate,
        ["fid", "mancodigo", "dwellings", "geometry"],
    )
    return filtered.select(
        *attribute_columns(filtered),
        lit(get_crs(filtered)).alias("srid"),
        "geometry.bbox.*",
    )


def answer_map_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write spatially clustered blocks, stops, parks and routes and return the features in each of ``MAP_WINDOWS``."""
    tables = Tables(spark, data_dir)
    layers = {
        "blocks": tables.blocks(),
        "stops": tables.stops(),
        "parks": tables.parks(),
        "routes": tables.routes(),
    }
    values_sql = ", ".join(
        str((window_no, *window)) for window_no, window in enumerate(MAP_WINDOWS, 1)
    )
    windows = spark.sql(
        f"VALUES {values_sql} AS windows (window_no, xmin, ymin, xmax, ymax)"
    )
    return map_windows.query_windows(
        windows,
        map_windows.write_clustered_layers(layers, new_run_folder(spark, "by-place")),
    )


def convert_layer_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocks in EPSG:4686 and Web Mercator; return bounds in each CRS and centres reprojected to metres."""

    def round_trip(srid: int) -> DataFrame:
        df = _round_trip_crs(Tables(spark, data_dir).blocks(), srid)
        return df.select("fid", lit(srid).alias("stored_srid"), *df.columns[1:])

    geographic, mercator = run_concurrently(
        spark,
        partial(round_trip, EPSG_MAGNA_SIRGAS),
        partial(round_trip, EPSG_WEB_MERCATOR),
    )
    return geographic.union(mercator)


def shift_layer_datum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blocks in the ``OLD_SURVEY`` CRS; return bounds in that CRS and centres reprojected back, in metres."""
    return _round_trip_crs(Tables(spark, data_dir).blocks(), OLD_SURVEY)


def export_scores_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable blocks and their scores as newline-delimited GeoJSON and return them with their bounds."""
    properties = ["mancodigo", *STORED_SCORES]
    features = maps.with_geojson(_scored_blocks(spark, data_dir), "fid", properties)
    features = materialize(
        features.select("fid", *properties, *geo.degree_bounds(), "feature_json")
    )
    write_documents(features.select("feature_json"), new_run_folder(spark, "geojson"))
    return features


def export_score_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored blocks as vector tiles: mean scores per grid cell at zooms 6 to 12, outlines at 13 and 14."""
    blocks = _scored_blocks(spark, data_dir)
    tiles = maps.build_vector_tiles(
        blocks, "blocks", "mancodigo", STORED_SCORES, OVERVIEW_ZOOMS, DETAIL_ZOOMS
    )
    return write_table(
        tiles.withColumnRenamed("rows", "block_rows"), new_run_folder(spark, "tiles")
    )


def _measure_stored_polygons(
    spark: SparkSession, folder: str, layer_name: str, *fields: str
) -> DataFrame:
    """Compute ``shells``, ``holes`` and ``area_m2`` for a GeoPackage layer, using the ring roles in the files."""
    layer = read_geopackages(
        spark,
        folder,
        layer_name,
        fields=["fid", *fields, "geometry"],
        member_starts="starts",
    )
    # A buffer may extend beyond the mapped area.
    layer = layer.withColumn(
        "geometry", geo.shape("geometry.kind", "geometry.parts", None)
    )
    signs = transform(
        "geometry.parts",
        lambda _, index: when(array_contains("starts", index), 1).otherwise(-1),
    )
    signed_areas = zip_with(
        geo.ring_areas(), signs, lambda area, sign: F.abs(area) * sign
    )
    area = aggregate(signed_areas, lit(0.0), lambda acc, x: acc + x)
    shell_count = array_size("starts")
    metrics = {
        "shells": shell_count,
        "holes": geo.part_count() - shell_count,
        "area_m2": area,
    }
    return layer.withColumns(metrics).select("fid", *fields, *metrics)


def _round_trip_crs(blocks: DataFrame, crs: Crs) -> DataFrame:
    """Write the blocks in ``crs``, then read and reproject them back using only the layer's stored CRS metadata."""
    path = new_run_folder(blocks.sparkSession, "exchange")
    exchange.export_in_crs(blocks, path, crs)
    stored = read_layer(blocks.sparkSession, path)
    stored = stored.select(
        "fid",
        "mancodigo",
        geo.vertex_count().alias("vertex_count"),
        "geometry.bbox.*",
        "geometry",
    )
    return (
        reproject(stored)
        .withColumns({f"centre_{axis}": geo.centre(axis) for axis in "xy"})
        .drop("geometry")
    )


def _scored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return with_stored_scores(tables.blocks(), "fid", tables.read("master_table"))
