"""Spatial layers: DataFrames with a ``geometry`` column whose metadata holds its coordinate reference system (CRS).

A layer has a single CRS, so it is stored in the schema. A layer without one is rejected while the plan is built,
and reprojecting a layer that is already in metres is a no-op.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, when

from blockreach.functions import crs_text
from blockreach.functions import geometry as geo
from blockreach.functions.batches import with_optimizer_barrier, apply_arrow_kernel
from blockreach.functions.cells import find_column
from blockreach.functions.projection import (
    EPSG_WGS84,
    METRES,
    CoordinateSystem,
    Crs,
    get_datum_shifts,
    project_parts,
)
from blockreach.functions.sqltext import quoted
from blockreach.session import spread


def with_geometry(df: DataFrame, geometry: Column, srid: Crs) -> DataFrame:
    """Set the geometry column and its CRS, given as an EPSG code or a full definition."""
    metadata = {"srid": crs_text.get_srid(srid)}
    if isinstance(srid, CoordinateSystem):
        metadata |= {"system": crs_text.to_json(srid), "wkt": crs_text.to_wkt(srid)}
    return df.withColumn("geometry", geometry).withMetadata("geometry", metadata)


def point_layer(
    df: DataFrame, x: str = "lon", y: str = "lat", srid: Crs = EPSG_WGS84
) -> DataFrame:
    """Build a point layer from two coordinate columns, keeping both columns."""
    vertex = f"array(double({quoted(x)}), double({quoted(y)}))"
    return with_geometry(
        df, geo.shape("'point'", f"array(array({vertex}))", srid), srid
    )


def line_layer(df: DataFrame, paths: str, srid: Crs) -> DataFrame:
    """Build a line layer, replacing the ``paths`` column with the geometry."""
    return with_geometry(df, geo.shape("'line'", quoted(paths), srid), srid).drop(paths)


def polygon_layer(df: DataFrame, rings: str, srid: Crs) -> DataFrame:
    """Build a polygon layer, replacing the ``rings`` column with the geometry."""
    return with_geometry(df, geo.shape("'polygon'", quoted(rings), srid), srid).drop(
        rings
    )


def get_crs(layer: DataFrame) -> Crs:
    """Return the layer's EPSG code or CRS definition. Raises ``ValueError`` if it has neither."""
    require_columns(layer, "geometry")
    metadata = layer.schema["geometry"].metadata
    if "system" in metadata:
        return crs_text.from_json(metadata["system"])
    srid = metadata.get("srid")
    if srid is None or srid <= 0:
        raise ValueError("the layer has no CRS; declare one with with_geometry()")
    return srid


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any of the given columns is missing."""
    missing = [name for name in names if find_column(df, name) is None]
    if missing:
        raise ValueError(
            f"the table has no column {', '.join(missing)}; its columns are {df.columns}"
        )


def attribute_columns(layer: DataFrame) -> list[str]:
    """Return all column names except ``geometry``."""
    return [name for name in layer.columns if name != "geometry"]


def reproject(layer: DataFrame, srid: Crs = METRES) -> DataFrame:
    """Reproject a layer to the given CRS, or return it unchanged if it already uses that CRS.

    Datum transformations run on Arrow batches, because Spark would interpret their large expressions for each vertex.
    """
    source_crs = get_crs(layer)
    if source_crs == srid:
        return layer
    if not get_datum_shifts(source_crs, srid):
        return with_geometry(layer, geo.projected("geometry", source_crs, srid), srid)
    layer = layer.withColumn("geometry", with_optimizer_barrier(col("geometry")))
    is_usable_or_empty = geo.is_usable() | (array_size("geometry.parts") == 0)
    parts = when(is_usable_or_empty, col("geometry.parts"))
    projected_parts = when(
        is_usable_or_empty,
        apply_arrow_kernel(
            project_parts, geo.PARTS_TYPE, parts, source=source_crs, target=srid
        ),
    )
    layer = with_geometry(
        layer.withColumn("_moved", projected_parts),
        geo.shape("geometry.kind", "_moved", None),
        srid,
    )
    return layer.drop("_moved")


def drop_null_geometry(layer: DataFrame) -> DataFrame:
    """Drop rows with a null geometry. Empty and invalid geometries are kept."""
    return _filter_geometries(layer, "g.kind IS NOT NULL")


def filter_usable_geometries(layer: DataFrame) -> DataFrame:
    """Keep the rows whose geometry has a bounding box and can therefore be measured."""
    return _filter_geometries(layer, "g.bbox IS NOT NULL")


def _filter_geometries(layer: DataFrame, condition: str) -> DataFrame:
    """Keep the rows whose geometry, aliased as ``g``, satisfies a SQL condition.

    A plain filter would be pushed down below the projections that build the geometry and re-evaluate them several times.
    """
    return with_geometry(
        layer,
        expr(f"explode(filter(array(geometry), g -> {condition}))"),
        get_crs(layer),
    )


def deduplicate_shapes(
    layer: DataFrame, *aggregations: Column, by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate to one row per usable geometry and ``by`` group, in metres, so that duplicates are measured once."""
    return (
        filter_usable_geometries(reproject(layer))
        .groupBy(*by, "geometry")
        .agg(*aggregations)
    )


def deduplicate_features(layer: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select the key, the given columns and the geometry, and drop duplicate rows."""
    return spread(layer.select(key, *columns, "geometry").distinct(), key)


def centres(layer: DataFrame) -> DataFrame:
    """Convert usable geometries to points at their bounding box centres, also adding ``x`` and ``y`` columns."""
    with_centres = filter_usable_geometries(reproject(layer)).withColumns(
        {"x": geo.centre("x"), "y": geo.centre("y")}
    )
    return point_layer(with_centres, "x", "y", METRES)


def union_layers(layers: list[DataFrame]) -> DataFrame:
    """Union layers with the same columns, reprojecting to metres unless they share a CRS."""
    distinct_crs = {get_crs(layer) for layer in layers}
    srid = distinct_crs.pop() if len(distinct_crs) == 1 else METRES
    combined = reproject(layers[0], srid)
    for layer in layers[1:]:
        combined = combined.unionByName(reproject(layer, srid))
    return combined
