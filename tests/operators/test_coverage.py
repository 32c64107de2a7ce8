"""Tests for lengths, areas, coverage ratios, dissolved buffers and count estimates on analytic and random shapes."""

import math

import pytest
from pyspark.sql.functions import col

from blockreach.operators import coverage
from blockreach.operators.buffers import buffer, dissolve_buffers
from blockreach.operators.estimates import estimate_counts
from blockreach.operators.overlaps import find_overlaps
from tests.support.compare import assert_buffer, assert_rows_equal
from tests.support.odd_rows import box
from tests.support.plane import ShapeCollection
from tests.support.samples import (
    as_shape,
    layer,
    line,
    point,
    polygon,
    make_random_shapes,
)


def test_length_within_counts_each_line_once_when_near_multiple_edges(spark):
    u_shape = [
        [0, 0],
        [0, 300],
        [50, 300],
        [50, 50],
        [250, 50],
        [250, 300],
        [300, 300],
        [300, 0],
    ]
    crossing_line = line([[150, -5_000], [150, 5_000]])
    result = coverage.length_within(
        layer(spark, "a", [polygon(u_shape)]),
        "a",
        layer(spark, "b", 2 * [crossing_line]),
        800,
    )
    assert_rows_equal(
        result.collect(), [(1, 2 * (800 + 300 + math.sqrt(800**2 - 100**2)))]
    )


def test_area_within_counts_overlaps_once_and_excludes_holes(spark):
    sites = layer(spark, "a", [point(0, 0), point(20_000, 0)])
    parks = [
        *2 * [polygon(box(0, 0, 301, 101), box(10, 10, 21, 11))],
        polygon([[201, 1], [401, 1], [201, 201]]),
        polygon(box(20_000, -3_000, 3_000, 6_000)),
    ]
    areas = dict(
        coverage.area_within(sites, "a", layer(spark, "b", parks), 800).collect()
    )
    assert areas == pytest.approx(
        {1: 301 * 101 - 21 * 11 + 100 * 100, 2: math.pi * 800**2 / 2}, rel=1e-3
    )


def test_share_near_points_handles_thin_and_large_sites(spark):
    sites = [
        polygon(box(0, 0, 1_600, 1)),
        polygon(box(0, 0, 1, 800)),
        polygon(box(-500, -500, 1_000, 1_000)),
    ]
    dense_points = layer(
        spark, "b", [point(n % 20 / 1e3, n // 20 / 1e3) for n in range(400)]
    )
    shares = dict(
        coverage.share_near_points(
            layer(spark, "a", sites), "a", dense_points, 400
        ).collect()
    )
    assert shares == pytest.approx({1: 0.25, 2: 0.5, 3: math.pi * 0.4**2}, abs=0.005)


def test_overlaps_follow_the_even_odd_rule(spark):
    frame = polygon(box(0, 0, 40, 40), box(10, 10, 20, 20))
    bow_tie = polygon([[0, 0], [40, 40], [40, 0], [0, 40]])
    shapes = layer(
        spark,
        "id",
        [frame, bow_tie, polygon(box(18, 10, 4, 4)), polygon(box(40, 0, 9, 9)), frame],
    )
    result = find_overlaps(shapes, "id", 1.0).select(
        "first.id", "second.id", "overlap_m2", "smaller_m2"
    )
    assert_rows_equal(
        result.collect(),
        [(1, 2, 600.0, 800.0), (1, 5, 1_200.0, 1_200.0), (2, 5, 600.0, 800.0)],
    )


@pytest.mark.parametrize("distance", [60.0, 800.0])
def test_individual_and_dissolved_buffers_of_random_shapes(
    spark, as_on_a_cluster, distance
):
    samples = make_random_shapes(8, 45)
    shapes = list(map(as_shape, samples))
    shapes_df = layer(spark, "id", samples).withColumn("third", col("id") % 3)
    for row in (
        buffer(shapes_df, distance, "area_m2")
        .selectExpr("id", "geometry.parts AS rings", "area_m2")
        .collect()
    ):
        assert_buffer(row.asDict(), [shapes[row.id - 1]], distance)
    dissolved_df = dissolve_buffers(shapes_df, "third", distance, "area_m2").withColumn(
        "rings", col("geometry.parts")
    )
    dissolved_rows = dissolved_df.sort("third").collect()
    for row, members in zip(
        dissolved_rows, (shapes[2::3], shapes[0::3], shapes[1::3]), strict=True
    ):
        assert_buffer(row.asDict(), members, distance)


def test_estimated_counts_are_within_tolerance_for_all_site_sizes(spark):
    sites = make_random_shapes(9, 150)
    features = make_random_shapes(10, 120)
    estimates = dict(
        estimate_counts(
            layer(spark, "a", sites), "a", {"n": layer(spark, "b", features)}, 700, 140
        ).collect()
    )
    reference = ShapeCollection(map(as_shape, features))
    for site_id, site in enumerate(map(as_shape, sites), 1):
        assert (
            reference.count_near(site, 560)
            <= estimates[site_id]
            <= reference.count_near(site, 840)
        )
