"""Check broadcast and shuffle distance joins against hand-computed and brute-force results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from blockreach.kernels.touching import touches
from blockreach.operators import counts
from blockreach.operators.buffers import buffer
from blockreach.operators.layers import point_layer
from blockreach.operators.nearest import nearest
from blockreach.operators.point_sums import sum_near_points
from blockreach.operators.spatial_join import (
    candidate_pairs,
    distance_join,
    pairs_within,
    spatial_join,
    sum_within,
)
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import box
from tests.support.plane import Shape
from tests.support.samples import (
    as_shape,
    make_sample_stops,
    make_sample_blocks,
    make_sample_parks,
    layer,
    line,
    point,
    polygon,
    make_random_shapes,
    table,
)


@pytest.fixture(params=["broadcast", "shuffle"])
def strategy(request):
    if request.param == "shuffle":
        request.getfixturevalue("as_on_a_cluster")
    return request.param


@pytest.fixture(scope="module")
def tangle(spark):
    """Return two layers of random geometries and their brute-force pairwise distances."""
    left = make_random_shapes(1, 90)
    right = make_random_shapes(2, 70)
    shapes = [list(enumerate(map(as_shape, side), 1)) for side in (left, right)]
    distances = {
        (m, n): round(a.distance(b), 6) for m, a in shapes[0] for n, b in shapes[1]
    }
    return layer(spark, "a", left), layer(spark, "b", right), distances


def test_count_within_matches_hand_computed_counts(spark, strategy):
    layers = {"stops": make_sample_stops(spark), "parks": make_sample_parks(spark)}
    counts_df = counts.count_within(make_sample_blocks(spark), "fid", layers).select(
        "fid", "stops", "parks"
    )
    assert sorted(counts_df.collect()) == [
        (1, 3, 1),
        (2, 1, 0),
        (3, 0, 1),
        (4, 2, 0),
        (5, 0, 2),
    ]


def test_left_join_preserves_unmatched_rows_and_duplicates(spark):
    stops_df = make_sample_stops(spark).filter("stop_id IN (3, 4)")
    joined_df = spatial_join(
        make_sample_blocks(spark),
        stops_df.unionByName(stops_df.filter("stop_id = 4")),
        "fid",
        800,
    )
    unmatched = [(n, f"00{n}", None, None) for n in (3, 4, 5)]
    assert sorted(joined_df.collect()) == [
        (1, "001", 3, 800.0),
        (2, "002", 4, 400.0),
        (2, "002", 4, 400.0),
        *unmatched,
    ]


def test_buffer_counts_use_polygon_intersection_instead_of_distance(spark, strategy):
    sites = [
        point(0, 0),
        polygon(box(0, 0, 0.5, 0.5)),
        line([[0, 0], [1, 1]]),
        point(9_000, 0),
    ]
    rng = np.random.default_rng(5)
    positions = rng.uniform(797, 803, 300) * np.exp(1j * rng.uniform(0, 2 * np.pi, 300))
    xy = [(float(position.real), float(position.imag)) for position in positions]
    features = [
        *[point(x, y) for x, y in xy[:200] + xy[:20]],
        *[line([[2 * x, 2 * y], [x, y]]) for x, y in xy[200:250]],
        *[polygon(box(x, y, 1, 1)) for x, y in xy[250:]],
    ]
    shapes = list(map(as_shape, features))
    sites_df = layer(spark, "a", sites)
    buffer_rows = buffer(sites_df, 800).orderBy("a").select("geometry.parts").collect()
    buffer_shapes = [
        Shape("polygon", list(map(np.array, row.parts))) for row in buffer_rows
    ]
    expected = [
        sum(buffer_shape.distance(shape) == 0 for shape in shapes)
        for buffer_shape in buffer_shapes
    ]
    assert expected != [
        sum(as_shape(site).distance(shape) <= 800 for shape in shapes) for site in sites
    ]

    counts_df = counts.count_intersecting_buffers(
        sites_df, "a", {"found": layer(spark, "b", features)}, 800
    )
    assert [row.found for row in counts_df.orderBy("a").collect()] == expected


def test_touches_detects_boundary_contact_crossing_and_containment():
    def close_ring(ring):
        return [*ring, ring[0]]

    polygon_with_hole = [box(0, 0, 1_000, 1_000), box(400, 400, 200, 200)]
    enclosing_ring = close_ring(box(-30, -40, 1_100, 1_100))
    cases = [
        ([[[0, 500], [0, 500]]], False, True),
        ([[[0, 1_500], [0, 1_500]]], False, False),
        ([[[200, 200], [200, 200]]], False, True),
        ([[[480, 500], [480, 500]]], False, False),
        ([[[-50, 100], [1_050, 100], [1_050, 100]]], False, True),
        ([enclosing_ring], True, True),
        ([enclosing_ring], False, False),
        ([close_ring(box(-500, -500, 2_000, 2_000)), enclosing_ring], True, False),
    ]
    geometries, is_polygon, expected = map(list, zip(*cases))
    parts_type = pa.list_(pa.list_(pa.list_(pa.float64())))
    actual = touches(
        pa.array([polygon_with_hole] * len(cases), parts_type),
        pa.array(geometries, parts_type),
        pa.array(is_polygon),
    )
    assert actual.to_pylist() == expected


def test_distance_join_handles_touching_crossing_containment_and_holes(spark):
    polygon_with_hole = polygon(box(0, 0, 1_000, 1_000), box(400, 400, 200, 200))
    cases = [
        (point(0, 500), 0.0),
        (point(200, 200), 0.0),
        (point(480, 500), 80.0),
        (line([[-50, 100], [1_050, 100]]), 0.0),
        (line([[-50, -50]], [[100, 100], [110, 110]]), 0.0),
        (polygon(box(-500, -500, 2_000, 2_000)), 0.0),
        (polygon(box(450, 450, 60, 60)), 50.0),
        (polygon(box(-500, -500, 2_000, 2_000), box(-30, -40, 1_100, 1_100)), 30.0),
        (line(box(-30, -40, 1_100, 1_100)), 30.0),
    ]
    result_df = distance_join(
        layer(spark, "a", [polygon_with_hole]),
        layer(spark, "b", [shape for shape, _ in cases]),
        100,
    )
    assert sorted(result_df.collect()) == [
        (1, n, distance) for n, (_, distance) in enumerate(cases, 1)
    ]


@pytest.mark.parametrize(("distance", "cell"), [(0, None), (150, 3), (400, 60)])
def test_distances_match_brute_force_at_any_cell_size(tangle, strategy, distance, cell):
    left_df, right_df, distances = tangle
    expected = [(*pair, dist) for pair, dist in distances.items() if dist <= distance]
    assert_rows_equal(
        distance_join(left_df, right_df, distance, cell).collect(), expected
    )
    assert_rows_equal(
        pairs_within(left_df, right_df, distance, cell).collect(),
        [pair[:2] for pair in expected],
    )


def test_sum_within_groups_by_right_side_column(tangle, strategy):
    left_df, right_df, distances = tangle
    weighted_df = left_df.withColumns({"whole": col("a"), "half": col("a") / 2})
    totals = Counter()
    for (a, b), dist in distances.items():
        totals[b] += a * (dist <= 250)
    result_df = sum_within(weighted_df, right_df, 250, ["b"], ["whole", "half"])
    assert_rows_equal(
        result_df.collect(),
        [(b, total, total / 2) for b, total in totals.items() if total],
    )


def test_count_by_radius_matches_individual_counts(tangle):
    left_df, right_df, distances = tangle
    radii = [0, 50, 100, 350, 900]
    totals = Counter(
        (a, radius)
        for (a, _), dist in distances.items()
        for radius in radii
        if dist <= radius
    )
    expected = [
        (a, radius, totals[a, radius]) for a in range(1, 91) for radius in radii
    ]
    assert_rows_equal(
        counts.count_by_radius(left_df, "a", {"found": right_df}, radii).collect(),
        expected,
    )


def test_nearest_matches_brute_force(tangle, strategy):
    left_df, right_df, distances = tangle
    expected = []
    for a in range(1, 91):
        for is_small_group in (True, False):
            ranked = sorted(
                (distances[a, b], b) for b in range(1, 71) if (b <= 2) == is_small_group
            )
            expected += [
                (a, is_small_group, b, dist, rank)
                for rank, (dist, b) in enumerate(ranked[:4], 1)
            ]
    assert_rows_equal(
        nearest(
            left_df, "a", right_df.withColumn("few", col("b") <= 2), "b", "few", k=4
        ).collect(),
        expected,
    )


def test_cell_skewed_on_both_sides_is_split_without_losing_pairs(
    spark, as_on_a_cluster
):
    def make_dense_layer(key, row_count):
        points_df = spark.range(row_count).selectExpr(
            f"id AS {key}", "1000010D + id % 50 AS x", "1000010D AS y"
        )
        return point_layer(points_df, "x", "y", 3116).drop("x", "y")

    pairs_df = pairs_within(
        make_dense_layer("a", 3_500), make_dense_layer("b", 2_500), 0.5
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_500 * 50
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_diagonal_line_candidate_count_scales_linearly_with_length(spark):
    grid_df = spark.range(200 * 200).selectExpr(
        "id AS a", "1e6 + id DIV 200 * 250 AS x", "1e6 + id % 200 * 250 AS y"
    )
    sites_df = point_layer(grid_df, "x", "y", 3116).drop("x", "y")
    lines_df = layer(
        spark,
        "b",
        [
            line([[1_010, 1_130], [1_010 + 12 * n, 1_130 + 11 * n]])
            for n in (1_000, 4_000)
        ],
    )
    candidate_counts = dict(
        candidate_pairs(sites_df, lines_df, 300).groupBy("b").count().collect()
    )
    assert (
        3.5 < candidate_counts[2] / candidate_counts[1] < 4.5
        and candidate_counts[2] < 200 * 200 / 10
    )


def test_point_sums_in_and_around_dense_clusters(spark, strategy):
    rng = np.random.default_rng(7)
    coords = 1e6 + np.concatenate(
        [rng.normal(0, 0.5, (2_500, 2)), rng.integers(-90, 90, (900, 2)), [[900, 0]]]
    )
    weights = rng.integers(1, 9, len(coords))
    points_df = table(
        spark,
        "id int, x double, y double, weight bigint",
        zip(range(len(coords)), *coords.T, weights),
    )
    result_df = sum_near_points(
        points_df.drop("weight"), points_df.drop("id"), 60, ["id"], ["weight"]
    )
    assert_rows_equal(
        result_df.collect(),
        enumerate(
            weights[np.hypot(*(coords - centre).T) <= 60].sum() for centre in coords
        ),
    )


def test_joins_handle_empty_inputs(spark, strategy):
    blocks_df = make_sample_blocks(spark)
    stops_df = make_sample_stops(spark)
    assert [
        row.stops
        for row in counts.count_within(
            blocks_df, "fid", {"stops": stops_df.limit(0)}
        ).collect()
    ] == 5 * [0]
    assert spatial_join(blocks_df.limit(0), stops_df, "fid", 800).isEmpty()


def test_invalid_arguments_raise_value_error(spark):
    blocks_df = make_sample_blocks(spark)
    stops_df = make_sample_stops(spark)
    with pytest.raises(ValueError, match="not negative"):
        distance_join(blocks_df, stops_df, -1)
    with pytest.raises(ValueError, match="both layers have the column"):
        distance_join(blocks_df, blocks_df, 1)
    with pytest.raises(ValueError, match="'left' or 'inner'"):
        spatial_join(blocks_df, stops_df, "fid", how="full")
    with pytest.raises(ValueError, match="must ascend"):
        counts.count_by_radius(blocks_df, "fid", {"stops": stops_df}, [400, 200])
