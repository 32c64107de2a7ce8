"""Read and write layers using a single location string, as given on the command line or in a config file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import IntegralType

from blockreach.functions import geometry as geo
from blockreach.functions.cells import find_column, unique_column_name
from blockreach.functions.crs_text import get_srid
from blockreach.functions.projection import Crs
from blockreach.operators.layers import (
    get_crs,
    line_layer,
    point_layer,
    polygon_layer,
    with_geometry,
)
from blockreach.operators.master import BLOCK_ID
from blockreach.session import spread
from blockreach.sources.geopackage import read_geopackages, write_geopackages
from blockreach.sources.stored import read_layer, read_table, write_layer

_NAMED_LAYER_PATTERN = re.compile(r"(.+)#([^/]+)")


def open_layer(spark: SparkSession, source: str, crs: Crs | None = None) -> DataFrame:
    """Read a layer from a location in one of three formats. ``crs`` overrides the layer's declared CRS.

    * ``PATH`` is a layer written by this library.
    * ``PATH#NAME`` is a layer in a GeoPackage file or a directory of GeoPackage files.
    * ``PATH@EPSG`` is a Parquet table with ``rings``, ``paths`` or ``lon`` and ``lat`` in that coordinate system.
      The ``@EPSG`` suffix is optional when ``crs`` is given.
    """
    if layer_match := _NAMED_LAYER_PATTERN.fullmatch(source):
        return read_geopackages(spark, *layer_match.groups(), crs=crs)
    if epsg_match := re.fullmatch(r"(.+)@(\d+)", source):
        source = epsg_match[1]
        crs = crs or int(epsg_match[2])
    if crs is None:
        return read_layer(spark, source)
    df = read_table(spark, source)
    for column, build_layer in (("rings", polygon_layer), ("paths", line_layer)):
        if column in df.columns:
            return build_layer(spread(df, column), column, crs)
    if "geometry" in df.columns and not epsg_match:
        return with_geometry(
            df.drop("srid"), geo.shape("geometry.kind", "geometry.parts", crs), crs
        )
    return point_layer(df, srid=crs)


def store_layer(layer: DataFrame, target: str) -> DataFrame:
    """Write a layer as Parquet to ``PATH``, or as GeoPackage files to ``PATH#NAME``, and return it with its ``srid``.

    GeoPackage rows require an id, so one is generated if the layer has no integer ``fid``.
    """
    if not (layer_match := _NAMED_LAYER_PATTERN.fullmatch(target)):
        return write_layer(layer, target)
    id_column = find_column(layer, BLOCK_ID)
    if id_column is None or not isinstance(
        layer.schema[id_column].dataType, IntegralType
    ):
        id_column = unique_column_name(BLOCK_ID, layer.columns)
        layer = layer.withColumn(id_column, monotonically_increasing_id() + 1)
    write_geopackages(layer, *layer_match.groups(), id_column)
    return read_geopackages(layer.sparkSession, *layer_match.groups()).withColumn(
        "srid", lit(get_srid(get_crs(layer)))
    )
