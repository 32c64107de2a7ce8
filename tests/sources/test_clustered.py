"""Test that Hilbert-clustered layers return the same rows as a full scan while reading a fraction of the data."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit

from blockreach.cli import main
from blockreach.functions.hilbert import hilbert_index
from blockreach.jobs.map_windows import query_windows
from blockreach.operators.layers import point_layer
from blockreach.sources.clustered import read_intersecting, write_clustered
from blockreach.sources.stored import read_layer, write_layer
from tests.support.odd_rows import box
from tests.support.samples import (
    ORIGIN,
    as_shape,
    layer,
    polygon,
    make_random_shapes,
    table,
)

WINDOWS_SCHEMA = "window_no int, xmin double, ymin double, xmax double, ymax double"


def row_group_overlaps(row_group, low, high):
    """Return whether a Parquet row group's min/max statistics overlap [low, high] on both axes."""
    column_stats = {
        row_group.column(n).path_in_schema: row_group.column(n).statistics
        for n in range(row_group.num_columns)
    }
    bbox_stats = (column_stats[f"geometry.bbox.{field}"] for field in ("xmin", "ymin"))
    return all(
        stats.has_min_max and stats.min <= high and stats.max >= low
        for stats in bbox_stats
    )


def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark):
    cells_df = spark.range(32 * 32).selectExpr("id DIV 32 AS x", "id % 32 AS y")
    curve = np.array(
        sorted(
            cells_df.select(hilbert_index(col("x"), col("y"), 5), "x", "y").collect()
        )
    )
    assert curve[:, 0].tolist() == list(range(32 * 32))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def test_small_bbox_query_prunes_files_and_row_groups(spark, as_on_a_cluster, tmp_path):
    coord_exprs = [
        f"1e6 + pmod(xxhash64(id, '{axis}'), 100000) AS {axis}" for axis in "xy"
    ]
    points_df = point_layer(
        spark.range(120_000).selectExpr("id", *coord_exprs).replace(1e6, None, ["x"]),
        "x",
        "y",
        3116,
    )
    write_clustered(points_df, str(tmp_path), row_group_bytes=64 << 10)
    low, high = ORIGIN + 30_000, ORIGIN + 33_000
    bbox_df = table(spark, WINDOWS_SCHEMA, [(1, low, low, high, high)]).selectExpr(
        "struct(xmin, ymin, xmax, ymax) AS bbox"
    )

    actual_df = read_intersecting(spark, str(tmp_path), bbox_df)
    full_df = read_layer(spark, str(tmp_path))
    assert full_df.count() == 120_000
    expected_df = points_df.filter(
        col("x").between(low, high) & col("y").between(low, high)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    rows_scanned = (
        actual_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
    assert (
        0 < rows_scanned < 120_000 / 20
        and len(actual_df.inputFiles()) < len(full_df.inputFiles()) / 2
    )

    footers = [pq.read_metadata(path) for path in tmp_path.glob("*/*.parquet")]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    bytes_to_scan = sum(
        group.total_byte_size
        for group in row_groups
        if row_group_overlaps(group, low, high)
    )
    assert bytes_to_scan < sum(group.total_byte_size for group in row_groups) / 20


@pytest.mark.parametrize("clustered", [True, False])
def test_window_queries_return_exactly_the_intersecting_shapes(
    spark, tmp_path, clustered
):
    shapes = make_random_shapes(5, 80)
    rng = np.random.default_rng(5)
    location = f"{tmp_path}/plain"
    write_layer(
        layer(spark, "id", shapes).withColumn("copy", explode(lit([1, 1]))), location
    )
    if clustered:
        main(["cluster", str(tmp_path), f"shapes={location}"])
        location = f"{tmp_path}/shapes"
    rects = (
        50.0 * np.hstack([rng.integers(-40, 40, (60, 2)), rng.integers(0, 25, (60, 2))])
    ).tolist()
    expected = [(60, "shapes", n, True) for n in range(1, 81)]
    for window_no, rect in enumerate(rects):
        window = as_shape(polygon(box(*rect)))
        for n, shape in enumerate(map(as_shape, shapes), 1):
            if window.distance(shape) < 1e-7:
                is_contained = (window.box[:2] <= shape.box[:2]).all() and (
                    shape.box[2:] <= window.box[2:]
                ).all()
                expected.append((window_no, "shapes", n, is_contained))

    rows = [(n, *as_shape(polygon(box(*rect))).box) for n, rect in enumerate(rects)]
    rows += [(60, -np.inf, -np.inf, np.inf, np.inf), (61, None, 0, 9e9, 9e9)]
    rows += [(62, 0, 0, np.nan, 9e9), (63, 9e9, 0, 0, 9e9)]
    assert sorted(
        query_windows(
            table(spark, WINDOWS_SCHEMA, rows), {"shapes": location}
        ).collect()
    ) == sorted(expected)
