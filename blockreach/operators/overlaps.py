"""Detect overlapping polygons within a layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, least, struct

from blockreach.functions.batches import with_optimizer_barrier
from blockreach.functions.geometry import geometry_fingerprint
from blockreach.functions.sqltext import double
from blockreach.operators.grid import join_by_bbox
from blockreach.operators.layers import (
    attribute_columns,
    reproject,
    filter_usable_geometries,
)
from blockreach.operators.polygons import even_odd_area
from blockreach.operators.skew import skew_join
from blockreach.session import materialize, spread


def find_overlaps(layer: DataFrame, key: str, min_area: float) -> DataFrame:
    """Return the pairs of rows whose polygons overlap by more than ``min_area`` square metres.

    ``first`` and ``second`` hold their attributes, the lower key first. ``overlap_m2`` is the intersection area and
    ``smaller_m2`` the area of the smaller polygon. Geometries are deduplicated, so each distinct pair is measured once.
    """
    row = struct(*attribute_columns(layer)).alias("row")
    rows = materialize(
        filter_usable_geometries(reproject(layer)).select(
            row, geometry_fingerprint().alias("shape"), "geometry.*"
        )
    )
    pairs = _overlapping_shapes(
        rows.groupBy("shape", "bbox", "parts").count(), min_area
    )
    pairs = _expand_to_row_pairs(pairs, rows.select("shape", "row"))
    is_ordered = f"row_a.{key} < row_b.{key}"
    return pairs.filter(f"{is_ordered} OR shape_a != shape_b").selectExpr(
        f"if({is_ordered}, row_a, row_b) AS first",
        f"if({is_ordered}, row_b, row_a) AS second",
        "overlap_m2",
        "smaller_m2",
    )


def _overlapping_shapes(shapes: DataFrame, min_area: float) -> DataFrame:
    """Return each overlapping pair of distinct shapes once, plus a self-pair for each shape shared by several rows."""
    shapes = spread(shapes, "shape").withColumn(
        "area", with_optimizer_barrier(even_odd_area(col("parts")))
    )
    shapes = shapes.filter(col("area") > min_area)
    shapes = shapes.selectExpr(
        "bbox",
        "shape AS b_id",
        "count AS b_count",
        "parts AS b_parts",
        "area AS b_area",
    )

    bbox_overlap_area = " * ".join(
        f"(least(a_{axis}max, b_{axis}max) - greatest(a_{axis}min, b_{axis}min))"
        for axis in "xy"
    )
    pairs = join_by_bbox(None, shapes, 0.0, "48 * size(flatten(b_parts))").filter(
        f"{bbox_overlap_area} > {double(min_area)}"
    )
    pairs = pairs.filter("a_id < b_id OR a_id = b_id AND a_count > 1")
    # The even-odd area of both polygons' rings combined is the area of their symmetric difference.
    overlap_area = (
        col("a_area") + col("b_area") - even_odd_area(concat("a_parts", "b_parts"))
    ) / 2
    smaller_area = least("a_area", "b_area")
    area_cols = (
        with_optimizer_barrier(least(overlap_area, smaller_area)).alias("overlap_m2"),
        smaller_area.alias("smaller_m2"),
    )
    pairs = pairs.select(
        col("a_id").alias("shape_a"),
        col("b_id").alias("shape_b"),
        "a_count",
        "b_count",
        *area_cols,
    )
    return materialize(pairs.filter(col("overlap_m2") > min_area))


def _expand_to_row_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Expand each shape pair to all its ``row_a`` and ``row_b`` combinations, scanning ``rows`` only once."""
    shape_counts = pairs.selectExpr(
        "stack(2, shape_a, a_count, shape_b, b_count) AS (shape, count)"
    )
    paired_shapes = materialize(
        shape_counts.groupBy("shape").agg(F.max("count").alias("count"))
    )
    matched_rows = materialize(
        skew_join(
            rows, paired_shapes, ["shape"], ["row"], "inner", loads=paired_shapes
        ).drop("count")
    )

    def join_rows(pairs_df: DataFrame, side: str) -> DataFrame:
        shape_col = f"shape_{side}"
        row_col = f"row_{side}"
        return skew_join(
            matched_rows.toDF(shape_col, row_col),
            pairs_df,
            [shape_col],
            [row_col],
            "inner",
            loads=paired_shapes.toDF(shape_col, "count"),
        )

    return join_rows(materialize(join_rows(pairs.drop("a_count", "b_count"), "a")), "b")
