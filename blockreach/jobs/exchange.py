"""Import and export layers in other coordinate reference systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockreach.functions.projection import METRES, Crs
from blockreach.operators.layers import reproject
from blockreach.sources.locations import open_layer, store_layer


def export_in_crs(layer: DataFrame, target: str, crs: Crs) -> DataFrame:
    """Reproject a layer, write it with all attributes and the full CRS definition, and return the stored layer.

    Vertices are transformed independently, without a shuffle. Unusable geometries keep their rows but have no vertices.
    """
    return store_layer(reproject(layer, crs), target)


def convert_layer(
    spark: SparkSession,
    source: str,
    target: str,
    crs: Crs = METRES,
    source_crs: Crs | None = None,
) -> DataFrame:
    """Reproject the layer at ``source`` and write it to ``target``. ``source_crs`` overrides the stored CRS.

    Raises ``ValueError`` before writing anything if the layer's CRS is missing or unknown, or if a required datum
    shift is not provided.
    """
    return export_in_crs(open_layer(spark, source, source_crs), target, crs)
