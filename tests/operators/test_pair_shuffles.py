"""Tests that shuffle join output is either not reshuffled or spread over a task count that scales with its size."""

import pytest
from pyspark.sql.functions import expr, lit

from blockreach.operators import counts, grid, transit
from blockreach.operators.spatial_join import distance_join, spatial_join, sum_within
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import box
from tests.support.samples import layer, line, point, polygon

IDS = range(1, 41)
PAIR_COUNT = len(IDS) ** 2


@pytest.fixture
def run(as_on_a_cluster, settings, monkeypatch):
    """Provide a function returning a query's rows, largest shuffle row count and highest mean shuffle rows per task."""
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    )
    monkeypatch.setattr(grid, "_MEETINGS_PER_TASK", 100)

    def collect_with_metrics(df):
        rows = df.collect()
        stack = [df._jdf.queryExecution().executedPlan()]
        max_shuffled = 0
        max_per_task = 0
        while stack:
            node = stack.pop()
            if node.nodeName() == "Exchange":
                written = node.metrics().apply("shuffleRecordsWritten").value()
                max_shuffled = max(max_shuffled, written)
                max_per_task = max(max_per_task, written / node.numPartitions())
            stack += [node.children().apply(n) for n in range(node.children().size())]
        return rows, max_shuffled, max_per_task

    return collect_with_metrics


@pytest.fixture
def blocks(spark):
    """Small blocks, all inside one grid cell."""
    return layer(spark, "fid", [polygon(box(100 + 2 * n, 100, 1, 1)) for n in IDS])


@pytest.fixture
def long_blocks(spark):
    """Blocks that span two grid cells and match every route in both."""
    return layer(spark, "fid", [polygon(box(100 + 2 * n, -10, 1, 1_200)) for n in IDS])


@pytest.fixture
def routes(spark):
    """Lines that are split into four chunks each."""
    return layer(
        spark, "route", [line([[300 + n, -2_000], [300 + n, 2_000]]) for n in IDS]
    )


def test_floating_catchment_access_does_not_shuffle_pairs(spark, run, blocks):
    stops = layer(spark, "stop_id", [point(2 * n, 20) for n in IDS])
    stops = stops.selectExpr(
        "*", "geometry.bbox.xmin AS lon", "geometry.bbox.ymin AS lat"
    )
    access = transit.floating_catchment_access(
        blocks.selectExpr("*", "10 AS dwellings"), "fid", stops, 800.0
    )
    rows, max_shuffled, _ = run(access)
    assert sum(10 * row.stops_per_1000 for row in rows) == pytest.approx(
        1_000 * len(IDS)
    )
    assert max_shuffled < PAIR_COUNT / 4


def test_route_pairs_inside_a_cell_are_not_shuffled(run, blocks, routes):
    rows, max_shuffled, _ = run(spatial_join(blocks, routes, "fid", 800, "inner"))
    assert_rows_equal(rows, [(a, b, 199.0 + b - 2 * a) for a in IDS for b in IDS])
    assert max_shuffled < PAIR_COUNT / 4


def test_route_pairs_across_cells_are_merged_in_small_tasks(run, long_blocks, routes):
    rows, _, max_per_task = run(distance_join(long_blocks, routes, 800))
    assert_rows_equal(rows, [(a, b, 199.0 + b - 2 * a) for a in IDS for b in IDS])
    assert max_per_task < PAIR_COUNT / 4


def test_split_line_inside_polygon_has_zero_distance(spark):
    polygon_df = layer(spark, "a", [polygon(box(-900, -900, 5_000, 5_000))])
    line_df = layer(spark, "b", [line([[100, 100], [3_000, 100]])])
    assert distance_join(polygon_df, line_df, 800).collect() == [(1, 1, 0.0)]


def test_blocks_are_preaggregated_by_route_before_shuffle(
    spark, run, blocks, long_blocks
):
    routes = layer(
        spark, "route", [line([[300 + n, -100], [300 + n, 2_000]]) for n in IDS]
    )
    mixed_blocks = (
        blocks.filter("fid > 2")
        .unionByName(long_blocks.filter("fid <= 2"))
        .selectExpr("*", "fid AS homes")
    )
    rows, max_shuffled, _ = run(
        sum_within(mixed_blocks, routes, 800, ["route"], ["homes"])
    )
    assert_rows_equal(rows, [(n, sum(IDS)) for n in IDS])
    assert max_shuffled < PAIR_COUNT / 2


def test_routes_are_counted_by_code_without_shuffling_pairs(run, blocks, routes):
    coded_blocks = blocks.selectExpr("*", "string(fid % 2) AS code")
    rows, max_shuffled, _ = run(
        counts.count_by_code(
            coded_blocks, "fid", "code", {"routes": routes}, 800, at_least_one=True
        )
    )
    assert_rows_equal(rows, [("0", 20, PAIR_COUNT // 2), ("1", 20, PAIR_COUNT // 2)])
    assert max_shuffled < PAIR_COUNT


def test_routes_are_aggregated_by_block_in_small_tasks(spark, run, routes):
    sites = layer(
        spark, "fid", [point(100 + n / 100, 100) for n in range(PAIR_COUNT)]
    ).selectExpr("*", "fid % 2 AS code")
    result = counts.count_by_code(
        sites,
        "fid",
        "code",
        {"routes": routes.filter("route <= 2")},
        800,
        at_least_one=True,
    )
    rows, _, max_per_task = run(result)
    assert_rows_equal(
        rows, [(0, PAIR_COUNT // 2, PAIR_COUNT), (1, PAIR_COUNT // 2, PAIR_COUNT)]
    )
    assert max_per_task < PAIR_COUNT / 4


def get_replicated_rows_per_task(df):
    """Return the highest mean number of right-side rows replicated to grid cells per map task in an executed query."""
    stack = [df._jdf.queryExecution().executedPlan()]
    max_per_task = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and {"_cell", "b_runs"} <= set(
            node.schema().fieldNames()
        ):
            max_per_task = max(
                max_per_task,
                node.metrics().apply("shuffleRecordsWritten").value()
                / node.numMappers(),
            )
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return max_per_task


def test_single_partition_routes_are_replicated_to_cells_in_parallel(
    run, settings, monkeypatch, blocks, routes
):
    settings({"spark.sql.files.minPartitionNum": "1"})
    monkeypatch.setattr(grid, "_RIGHT_BYTES_PER_TASK", 10_000)
    monkeypatch.setattr(grid, "_COPIED_BYTES_PER_TASK", 40_000, raising=False)
    result = counts.count_within(blocks, "fid", {"routes": routes}).drop("geometry")
    assert_rows_equal(run(result)[0], [(n, len(IDS)) for n in IDS])
    assert 0 < get_replicated_rows_per_task(result) < 2 * len(IDS)


def test_routes_in_skewed_cells_are_counted_once_in_small_tasks(
    run, monkeypatch, blocks, long_blocks, routes
):
    monkeypatch.setattr(grid, "_ROWS_PER_CELL_PIECE", 30)
    mixed_blocks = blocks.unionByName(
        long_blocks.filter("fid <= 2").selectExpr("-fid AS fid", "geometry")
    )
    rows, _, max_per_task = run(
        counts.count_within(mixed_blocks, "fid", {"routes": routes}).drop("geometry")
    )
    assert_rows_equal(rows, [(n, len(IDS)) for n in (-2, -1, *IDS)])
    assert max_per_task < PAIR_COUNT / 4


def test_join_partition_count_scales_with_right_side_bytes(
    as_on_a_cluster, monkeypatch, blocks
):
    monkeypatch.setattr(grid, "_RIGHT_BYTES_PER_TASK", 100_000, raising=False)
    right_df = blocks.selectExpr("geometry.bbox", "binary(repeat('x', 25000)) AS items")
    pairs = grid.join_by_bbox(
        blocks.select("fid", "geometry.bbox"), right_df, 800, "length(items)"
    )
    assert pairs.count() == PAIR_COUNT
    assert pairs.rdd.getNumPartitions() >= len(IDS) * 25_000 / 100_000


def test_running_counts_by_block_and_month_use_small_tasks(spark, run, blocks):
    new_stops = layer(spark, "month", [point(2 * n, 20) for n in IDS]).withColumn(
        "stops", lit(1)
    )
    deltas = sum_within(blocks, new_stops, 800, ["fid", "month"], ["stops"])
    rows, _, max_per_task = run(
        deltas.withColumn(
            "stops", expr("sum(stops) OVER (PARTITION BY fid ORDER BY month)")
        )
    )
    assert_rows_equal(rows, [(n, month, month) for n in IDS for month in IDS])
    assert max_per_task < PAIR_COUNT / 4


def test_counts_by_radius_are_aggregated_in_small_tasks(spark, run):
    sites = layer(spark, "fid", [point(100 + n / 100, 100) for n in range(320)])
    radii = [100, 200, 300, 400, 500]
    stops = layer(spark, "stop", [point(100, 50 + radius) for radius in radii])
    rows, _, max_per_task = run(
        counts.count_by_radius(sites, "fid", {"stops": stops}, radii)
    )
    assert_rows_equal(
        rows, [(n, radius, radius // 100) for n in range(1, 321) for radius in radii]
    )
    assert max_per_task < len(rows) / 4
