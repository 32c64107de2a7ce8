"""Read and write layers in parallel as directories of GeoPackage files.

One location may hold several named layers. Writing a layer supersedes its previous version without affecting the others.
"""

from __future__ import annotations

import hashlib
import json
import weakref
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    floor,
    format_string,
    from_json,
    get_json_object,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    shiftleft,
    spark_partition_id,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from blockreach.functions import crs_text
from blockreach.functions import geometry as geo
from blockreach.functions.batches import apply_arrow_kernel
from blockreach.functions.cells import find_column, unique_column_name
from blockreach.functions.documents import WRITE_OPTIONS
from blockreach.functions.projection import (
    EPSG_WGS84,
    SUPPORTED_EPSG_CODES,
    CoordinateSystem,
    Crs,
)
from blockreach.functions.sqltext import quoted
from blockreach.kernels import gpkg_files
from blockreach.operators.layers import (
    attribute_columns,
    get_crs,
    require_columns,
    with_geometry,
)
from blockreach.operators.skew import split_groups
from blockreach.session import has_small_inputs, task_slots
from blockreach.sources import blobs, files
from blockreach.sources.editions import (
    new_edition,
    list_published_versions,
    require_version_path,
)
from blockreach.sources.geopackage_format import (
    SPLIT_BYTES,
    GeoPackageSource,
    table_schema,
)

ROWS_PER_FILE = 25_000

# Mapping from Spark types to GeoPackage column types.
_COLUMN_TYPES = {
    "boolean": "BOOLEAN",
    "tinyint": "TINYINT",
    "smallint": "SMALLINT",
    "int": "MEDIUMINT",
    "bigint": "INTEGER",
    "float": "FLOAT",
    "double": "DOUBLE",
    "string": "TEXT",
    "binary": "BLOB",
    "date": "DATE",
    "timestamp": "DATETIME",
}
# Other types are stored as text (JSON if nested). The column description records the Spark type after this prefix.
_TYPE_NOTE_PREFIX = "Spark type: "
_NESTED_TYPES = ("array", "map", "struct", "variant")
_ZONED_TIME_PATTERN = r":\d\d(\.\d*)?(Z|[+-][\d:]+)\z"
# Required for filter pushdown to Python sources. Enabling it changes no results: sources that use pushdown fail without it.
_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_sessions_with_source: weakref.WeakSet[SparkSession] = weakref.WeakSet()


def write_geopackages(
    layer_df: DataFrame,
    location: str,
    name: str,
    key: str,
    by: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write a layer as GeoPackage files with all its attributes and its CRS. ``key`` is its unique integer ID column.

    Files are limited to roughly ``rows_per_file`` rows. A large layer is shuffled only if ``by`` is set to partition
    the files by that column. Open rings are closed without moving any vertex. A ring contained in an odd number of the
    geometry's other rings is a hole of its innermost enclosing shell. Unusable geometries and NaNs are stored as null.
    """
    spark = layer_df.sparkSession
    layout = _layout_for(layer_df, name, key)
    parts = when(col("geometry.kind") == "polygon", geo.closed_rings()).otherwise(
        col("geometry.parts")
    )
    geometry = when(geo.is_usable(), col("geometry").withField("parts", parts)).alias(
        "geometry"
    )
    attribute_cols = [
        _serialize_column(column, dtype).alias(column)
        for column, dtype in layer_df.dtypes
        if column != "geometry"
    ]
    file_column = unique_column_name("_file", layer_df.columns)
    output_df = _partition_into_files(
        layer_df, file_column, layout.key, by, rows_per_file
    ).select(*attribute_cols, geometry, file_column)

    _register_source(spark)
    with new_edition(spark, location) as version_path:
        writer = output_df.write.format(GeoPackageSource.name()).options(
            layout=json.dumps(layout), fileColumn=file_column
        )
        writer.mode("append").save(files.qualify_path(spark, version_path))
        files.touch(spark, f"{version_path}/{_layer_marker(name)}")


def read_geopackages(
    spark: SparkSession,
    location: str,
    name: str,
    where: Column | str | None = None,
    fields: Sequence[str] | None = None,
    crs: Crs | None = None,
    member_starts: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a named layer and its CRS from a GeoPackage file or directory. Returns all rows and fields by default.

    ``where`` is any filter on the layer. Simple attribute predicates are pushed down to SQLite, so only matching rows
    are loaded. ``fields`` lists the columns to return and may include ``geometry``. ``crs`` overrides the CRS declared
    in the files. ``member_starts`` names an extra column holding the index in ``parts`` at which each member of the
    stored geometry starts; for polygons, these are the indices of the shells.

    Large files are split across tasks and read a few pages at a time. Files without the layer are skipped, and values
    that do not match their column's type become null. Raises ``ValueError`` if no file contains the layer, the files
    define it inconsistently, it has no CRS, or a requested field is missing.
    """
    version_path = _find_layer_version(spark, location, name)
    layout = _common_layout(spark, version_path, name)
    crs = crs or _declared_crs(layout, location)
    source_schema = table_schema(layout)
    empty_df = _as_layer(spark.read.schema(source_schema).parquet(), layout, crs)
    condition = expr(where) if isinstance(where, str) else where
    require_columns(empty_df, *(fields or []))
    selected_columns = [
        find_column(empty_df, field) for field in fields or empty_df.columns
    ]
    scan_columns = {
        *selected_columns,
        *_referenced_columns(condition, empty_df),
        *(["geometry"] if member_starts else []),
    }

    _register_source(spark)
    reader = spark.read.format(GeoPackageSource.name()).options(
        layer=name, pushFilters=condition is not None
    )
    reader = reader.options(splitBytes=split_bytes, minPartitions=task_slots(spark))
    pruned_schema = StructType(
        [
            field
            for field, column in zip(source_schema, empty_df.columns)
            if column in scan_columns
        ]
    )
    layer_df = _as_layer(
        reader.schema(pruned_schema).load(files.qualify_path(spark, version_path)),
        layout,
        crs,
        member_starts,
    )
    output_columns = [
        quoted(column)
        for column in (*selected_columns, member_starts)
        if column is not None
    ]
    if condition is None:
        return layer_df.select(*output_columns)
    spark.conf.set(_PUSHDOWN_SETTING, "true")
    # Spark reuses the filters last pushed to a Python source for all later uses of the same DataFrame. The generator
    # blocks pushdown of downstream filters, so the pushed filters never change.
    return layer_df.filter(condition).select(inline(array(struct(*output_columns))))


def _register_source(spark: SparkSession) -> None:
    """Activate the session on this thread and register the data source once per session.

    Spark looks up Python data sources in the calling thread's active session, and new threads have none.
    """
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    if spark not in _sessions_with_source:
        spark.dataSource.register(GeoPackageSource)
        _sessions_with_source.add(spark)


def _layout_for(layer_df: DataFrame, name: str, key: str) -> gpkg_files.Layout:
    crs = get_crs(layer_df)
    dtypes = dict(layer_df.dtypes)
    require_columns(layer_df, key)
    key = find_column(layer_df, key)
    if not isinstance(layer_df.schema[key].dataType, IntegralType):
        raise ValueError(f"the id {key} must be an integer, not {dtypes[key]}")
    column_types = {
        column: _COLUMN_TYPES.get(dtypes[column], "TEXT")
        for column in attribute_columns(layer_df)
    }
    unmapped_fields = (
        layer_df.schema[column]
        for column in column_types
        if dtypes[column] not in _COLUMN_TYPES
    )
    type_notes = {
        field.name: _TYPE_NOTE_PREFIX + field.dataType.json()
        for field in unmapped_fields
    }
    # Every GeoPackage must also include an SRS entry for WGS84.
    srs_entries = [_srs_entry(srs) for srs in dict.fromkeys([crs, EPSG_WGS84])]
    return gpkg_files.Layout(
        name,
        key,
        unique_column_name("geom", column_types),
        column_types,
        type_notes,
        srs_entries,
    )


def _srs_entry(crs: Crs) -> dict:
    is_custom_crs = isinstance(crs, CoordinateSystem)
    return {
        "organization": "NONE" if is_custom_crs else "EPSG",
        "code": crs_text.get_srid(crs),
        "definition": crs_text.to_wkt(crs),
        "description": crs_text.to_json(crs) if is_custom_crs else None,
    }


def _declared_crs(layout: gpkg_files.Layout, location: str) -> Crs:
    """Resolve the layer's CRS from its EPSG code if supported, otherwise from the definition in the file."""
    srs = layout.systems[0]
    if srs["code"] <= 0:
        raise ValueError(f"layer {layout.name} at {location} has no CRS")
    if srs["organization"] == "EPSG" and (
        srs["code"] in SUPPORTED_EPSG_CODES or not srs["definition"]
    ):
        return srs["code"]
    if (srs["description"] or "").startswith('{"ellipsoid"'):
        return crs_text.from_json(srs["description"])
    return crs_text.from_wkt(srs["definition"])


def _serialize_column(column: str, dtype: str) -> Column:
    value = col(quoted(column))
    if dtype == "timestamp":
        return get_json_object(
            to_json(struct(value.alias("at")), WRITE_OPTIONS), "$.at"
        )
    if dtype.startswith(_NESTED_TYPES):
        return to_json(value, WRITE_OPTIONS)
    return value if dtype in _COLUMN_TYPES and dtype != "date" else value.cast("string")


def _deserialize_column(column: str, layout: gpkg_files.Layout) -> Column:
    """Invert ``_serialize_column``. Timestamps without a time zone are interpreted as UTC."""
    value = col(quoted(column))
    type_note = layout.notes.get(column, "")
    if layout.columns[column] == "DATETIME":
        return (
            when(value.rlike(_ZONED_TIME_PATTERN), value)
            .otherwise(concat(value, lit("Z")))
            .try_cast("timestamp")
        )
    if type_note.startswith(_TYPE_NOTE_PREFIX):
        dtype = StructField.fromJson(
            {
                "name": column,
                "type": json.loads(type_note.removeprefix(_TYPE_NOTE_PREFIX)),
            }
        ).dataType
        return (
            from_json(value, dtype)
            if dtype.typeName() in _NESTED_TYPES
            else value.try_cast(dtype)
        )
    return value.try_cast("date") if layout.columns[column] == "DATE" else value


def _partition_into_files(
    layer_df: DataFrame, file_column: str, key: str, by: str | None, rows_per_file: int
) -> DataFrame:
    """Add ``file_column`` to identify each row's output file, keeping each file's rows contiguous."""
    if by is None:
        # Rebalance small layers to avoid writing one tiny file per core.
        layer_df = (
            layer_df.hint("rebalance", key).sortWithinPartitions(quoted(key))
            if has_small_inputs(layer_df)
            else layer_df
        )
        row_index = monotonically_increasing_id() - shiftleft(
            spark_partition_id().cast("bigint"), 33
        )
        return layer_df.withColumn(
            file_column, format_string("%05d", floor(row_index / rows_per_file))
        )
    keyed_df = layer_df.select(
        struct("*").alias("row"), col(quoted(by)).cast("string").alias("group")
    )
    split_df = split_groups(
        keyed_df.withColumn("id", col("row")[key]), ["group"], ["id"], rows_per_file
    )
    # The hash disambiguates groups that have the same sanitized name.
    sanitized_name = substring(
        regexp_replace(coalesce("group", lit("null")), "[^A-Za-z0-9]+", "_"), 1, 40
    )
    labeled_df = split_df.select(
        "row.*",
        format_string("%s-%016x-%d", sanitized_name, xxhash64("group"), "piece").alias(
            file_column
        ),
    )
    repartition_args = (
        [task_slots(layer_df.sparkSession)] if has_small_inputs(layer_df) else []
    )
    return labeled_df.repartition(
        *repartition_args, col(file_column)
    ).sortWithinPartitions(file_column)


def _layer_marker(name: str) -> str:
    return f"_LAYER-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def _find_layer_version(spark: SparkSession, location: str, name: str) -> str:
    """Return the latest published version containing the layer, falling back to the location's current path."""
    versions = reversed(list_published_versions(spark, location))
    layer_versions = (
        version_path
        for version_path in versions
        if files.exists(spark, f"{version_path}/{_layer_marker(name)}")
    )
    return next(layer_versions, None) or require_version_path(spark, location)


def _common_layout(
    spark: SparkSession, version_path: str, name: str
) -> gpkg_files.Layout:
    """Return the layout shared by the layer's files, reading the first pages of every file on the executors."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.gpkg", recursiveFileLookup=True)
        .load(version_path)
    )
    file_metadata = apply_arrow_kernel(
        gpkg_files.describe,
        "struct<layout: string, essence: string>",
        "path",
        layer=name,
    )
    metadata_df = (
        files_df.selectExpr("_metadata.file_path AS path")
        .select(file_metadata.alias("file"))
        .select("file.*")
    )
    layouts = [
        layout
        for _, layout in metadata_df.groupBy("essence").agg(F.min("layout")).head(3)
        if layout
    ]
    if len(layouts) != 1:
        raise ValueError(
            f"the files at {version_path} {'disagree about the' if layouts else 'have no'} layer {name}"
        )
    return gpkg_files.Layout(*json.loads(layouts[0]))


def _as_layer(
    source_df: DataFrame,
    layout: gpkg_files.Layout,
    crs: Crs,
    member_starts: str | None = None,
) -> DataFrame:
    """Deserialize the source columns in order and decode the blob as ``geometry``, renaming any conflicting attribute."""
    fallback_name = unique_column_name("geometry", [*layout.columns, "geometry"])
    aliases = {
        column: fallback_name if column.lower() == "geometry" else column
        for column in layout.columns
    }
    attribute_cols = [
        _deserialize_column(column, layout).alias(aliases[column])
        for column in source_df.columns
        if column in aliases
    ]
    if layout.geometry not in source_df.columns:
        return source_df.select(*attribute_cols)
    blob_column = quoted(layout.geometry)
    decoded_geometry = struct(
        blobs.decode_blob(blob_column).alias("shape"),
        blobs.is_empty(blob_column).alias("empty"),
    )
    decoded_df = source_df.select(*attribute_cols, decoded_geometry.alias("geometry"))
    if member_starts:
        decoded_df = decoded_df.withColumn(
            member_starts, col("geometry.shape.member_starts")
        )
    geometry = geo.shape(
        "geometry.shape.kind", "if(geometry.empty, array(), geometry.shape.parts)", crs
    )
    return with_geometry(decoded_df, when(isnotnull("geometry.shape"), geometry), crs)


def _referenced_columns(condition: Column | None, layer_df: DataFrame) -> list[str]:
    """Return the names of the columns referenced by ``condition``."""
    if condition is None:
        return []
    try:
        references = (
            layer_df.select(condition)
            ._jdf.queryExecution()
            .analyzed()
            .references()
            .toSeq()
        )
    except AnalysisException as error:
        raise ValueError(
            f"the filter does not fit the layer's fields {layer_df.columns}: {error}"
        ) from None
    return [
        find_column(layer_df, references.apply(i).name())
        for i in range(references.size())
    ]
