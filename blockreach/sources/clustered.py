"""Spatially clustered Parquet layers, which let a query over a small area skip most of the data.

Rows are sorted along a Hilbert curve, so every file, row group and page covers a compact area. Parquet uses min/max
statistics on the bounding-box columns to skip row groups and pages, and a small index of file extents prunes whole
files without opening them. A clustered layer is otherwise a regular layer that ``read_layer`` can also load.
"""

from __future__ import annotations

import urllib.parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    shiftleft,
    spark_partition_id,
    to_json,
    transform,
    when,
    xxhash64,
)

from blockreach.functions import geometry as geo
from blockreach.functions.geometry import BOX_FIELDS
from blockreach.functions.hilbert import hilbert_index
from blockreach.functions.projection import METRES, get_valid_bounds
from blockreach.functions.sqltext import double, struct
from blockreach.operators.grid import join_by_bbox
from blockreach.operators.layers import get_crs, reproject
from blockreach.sources import files
from blockreach.sources.editions import new_edition, require_version_path

ROW_GROUP_BYTES = 8 << 20

_ROWS_PER_PAGE = 1_000
# At this resolution, Hilbert curve cells are under 3 m wide.
_CURVE_BITS = 20
# One long geometry would inflate its row group's bounding box and defeat data skipping, so geometries are grouped by
# size class. The first class goes up to this width, and each following class is wider by this ratio.
_SMALL_SHAPE_M = 2_000.0
_CLASS_RATIO = 8.0
# Maximum number of bounding boxes in the pushdown filter. Together they cover all query areas.
_MAX_FILTER_BOXES = 32
_FILE_CELL_M = 16_000.0
_EXTENTS_PATH = "_index/extents"
_COLUMNS_PATH = "_index/columns"


def write_clustered(
    layer: DataFrame, location: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Write all rows and attributes of a layer in the metric CRS, replacing the previous version.

    Unusable geometries sort first. Clustering takes one range shuffle, with a hash of the other columns as tiebreaker
    so that many geometries at the same location do not skew a partition.
    """
    spark = layer.sparkSession
    df = reproject(layer).withColumn("srid", lit(METRES))
    width = when(
        geo.is_usable(),
        greatest(geo.bbox_extent("x"), geo.bbox_extent("y"), lit(_SMALL_SHAPE_M)),
    )
    size_class = ceil(log(_CLASS_RATIO, width / _SMALL_SHAPE_M))
    sort_key = shiftleft(size_class, 2 * _CURVE_BITS) + _hilbert_key("geometry.bbox")
    tiebreaker = xxhash64(
        to_json(col("row").dropFields("geometry")), spark_partition_id()
    )
    keyed_df = df.select(
        F.struct("*").alias("row"), sort_key.alias("place")
    ).withColumn("tie", tiebreaker)
    sorted_df = (
        keyed_df.repartitionByRange("place", "tie")
        .sortWithinPartitions("place")
        .select("row.*")
    )
    write_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": _ROWS_PER_PAGE,
    }
    with new_edition(spark, location) as folder:
        sorted_df.write.options(**write_options).parquet(folder)
        stored_df = spark.read.schema(df.select("geometry").schema).parquet(folder)
        by_file = (
            stored_df.selectExpr("_metadata.file_name AS file", "geometry.bbox")
            .dropna()
            .groupBy("file")
        )
        by_file.agg(_bbox_aggregate()).write.parquet(f"{folder}/{_EXTENTS_PATH}")
        df.limit(0).write.parquet(f"{folder}/{_COLUMNS_PATH}")


def read_intersecting(
    spark: SparkSession,
    location: str,
    areas: DataFrame,
    predicate: Column | None = None,
) -> DataFrame:
    """Read a superset of the stored rows whose bounding boxes intersect any ``bbox`` in ``areas``, given in metres.

    There may be any number of areas. Pass ``predicate`` to reuse their precomputed ``covering_filter``. A layer not
    written by ``write_clustered`` returns the same rows, but scans more data.
    """
    folder = require_version_path(spark, location)
    predicate = covering_filter(areas) if predicate is None else predicate
    if files.exists(spark, f"{folder}/{_EXTENTS_PATH}"):
        extents = spark.read.parquet(f"{folder}/{_EXTENTS_PATH}")
        matches = (
            join_by_bbox(
                areas.select("bbox"), extents, 0.0, "length(file)", _FILE_CELL_M
            )
            .select("file")
            .distinct()
        )
        # Collect the file list to the driver, as any file scan does.
        paths = [
            files.escape_glob(f"{folder}/{urllib.parse.unquote(name)}")
            for (name,) in matches.collect()
        ]
        layer = spark.read.schema(
            spark.read.parquet(f"{folder}/{_COLUMNS_PATH}").schema
        ).parquet(*paths)
    else:
        layer = spark.read.parquet(folder)
    return (
        layer.filter(predicate) if get_crs(layer) == METRES else reproject(layer)
    ).drop("srid")


def covering_filter(areas: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches every geometry whose bounding box intersects any area's ``bbox``.

    Areas close together on the Hilbert curve are merged into one box, which bounds the size of the predicate.
    """
    partitioned = areas.select("bbox").repartitionByRange(
        _MAX_FILTER_BOXES, _hilbert_key("bbox")
    )
    predicates = ["false"]
    for (bbox,) in (
        partitioned.groupBy(spark_partition_id())
        .agg(_bbox_aggregate())
        .select("bbox")
        .collect()
    ):
        axis_predicates = (
            f"geometry.bbox.{k}min <= {double(bbox[f'{k}max'])} AND geometry.bbox.{k}max >= {double(bbox[f'{k}min'])}"
            for k in "xy"
        )
        predicates.append(" AND ".join(axis_predicates))
    return expr(" OR ".join(predicates))


def _hilbert_key(bbox: str) -> Column:
    west, south, east, _ = get_valid_bounds(METRES)
    n_cells = 1 << _CURVE_BITS

    def cell_index(axis: str, origin: float) -> Column:
        centre = expr(f"({bbox}.{axis}min + {bbox}.{axis}max) / 2")
        return greatest(
            least(
                floor((centre - origin) * (n_cells / (east - west))), lit(n_cells - 1)
            ),
            lit(0),
        )

    cell_array = array(
        F.struct(cell_index("x", west).alias("x"), cell_index("y", south).alias("y"))
    )
    return transform(
        cell_array, lambda cell: hilbert_index(cell["x"], cell["y"], _CURVE_BITS)
    )[0]


def _bbox_aggregate() -> Column:
    return expr(
        struct(**{field: f"{field[1:]}(bbox.{field})" for field in BOX_FIELDS})
    ).alias("bbox")
