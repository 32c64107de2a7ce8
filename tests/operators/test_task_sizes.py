"""Per-task data volume stays bounded as tables grow, and operators avoid unnecessary shuffles and data transfer."""

import re
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blockreach.kernels import disks, mvt, segments, versions
from blockreach.operators import buffers, graph, grid, maps, nearest, regions
from blockreach.operators.layers import polygon_layer, reproject
from blockreach.plans import planning, proximity, scores, updates
from blockreach.plans.exports import OLD_SURVEY
from blockreach.session import task_slots
from blockreach.sources.tables import SCHEMAS, Tables
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import (
    box,
    place_in_degrees,
    place_in_metres,
    make_timestamp,
    place,
)
from tests.support.samples import make_sample_blocks, layer, point, table


@pytest.fixture
def little_memory(monkeypatch):
    """Return a helper that patches a kernel to raise MemoryError on batches of more than 70,000 items."""

    def limit_batch_size(module, name):
        kernel = getattr(module, name)

        def limited_kernel(batch, **kwargs):
            if len(batch.flatten()) > 70_000:
                raise MemoryError(f"{name} was handed {len(batch.flatten())} items")
            return kernel(batch, **kwargs)

        monkeypatch.setattr(module, name, limited_kernel)

    return limit_batch_size


def test_regions_are_merged_in_bounded_batches(spark, little_memory):
    little_memory(regions.kernel, "merge_areas")
    # The areas form a chain in which only the first two in each tile are small enough to merge.
    columns = (
        "id AS region",
        "double(id) AS x",
        "0D AS y",
        "if(id % 1000 < 2, 1D, 900D) AS size",
    )
    areas_df = spark.range(300_000).selectExpr(*columns, "1D AS first", "1D AS second")
    edges_df = spark.range(299_999).selectExpr("id AS a_region", "id + 1 AS b_region")
    merges_df = regions._merge_in_tiles(
        regions._RegionState(areas_df, edges_df, None), 1_000.0, 0, 100.0, 5_000
    )
    assert sorted(merges_df.collect()) == [(n + 1, n) for n in range(0, 300_000, 1_000)]


IDS = range(1, 41)
PAIRS = [(a, b) for a in IDS for b in IDS]


@pytest.fixture(scope="module")
def dense_tables(spark, tmp_path_factory):
    """Write a synthetic dataset with 40 features per layer, all within 200 m of each other, and return its path."""
    rows_by_table = {
        "city_blocks": [
            (n, str(n), "1", "1", 10, place_in_metres(box(2 * n, 0, 1, 1))) for n in IDS
        ],
        "bus_stops": [(n, None, *place(2 * n, 20)) for n in IDS],
        "parks": [(n, None, None, place_in_degrees(box(2 * n, 40, 1, 1))) for n in IDS],
        "bus_routes": [
            (n, None, place_in_degrees([[2 * n, 60], [2 * n, 70]])) for n in IDS
        ],
        "stop_edits": [
            (1, 1, "delete", None, None, make_timestamp(3, 9), make_timestamp(3, 9))
        ],
        "master_table": [(1, "1", None, None, "7", "2", "8", "3")],
        "listings": [(str(n), *5 * [None], *place(2 * n, 21), None, None) for n in IDS],
    }
    data_dir = tmp_path_factory.mktemp("dense")
    for name, rows in rows_by_table.items():
        table(spark, SCHEMAS[name], rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def in_small_tasks(spark, dense_tables, as_on_a_cluster, monkeypatch):
    """Return a query runner that targets 100 pairs per task and asserts that the join uses enough partitions."""
    original_deduplicate = grid._once_each
    partition_counts = []

    def record_partition_counts(joined, distance):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        partition_counts.extend(
            map(int, re.findall(r"hashpartitioning\(_cell\S*, _salt\S*, (\d+)\)", plan))
        )
        return original_deduplicate(joined, distance)

    def run_query(query, *columns):
        rows = query(spark, dense_tables).select(*columns).collect()
        assert max(partition_counts) >= len(PAIRS) / 100
        return rows

    monkeypatch.setattr(grid, "_once_each", record_partition_counts)
    monkeypatch.setattr(grid, "_MEETINGS_PER_TASK", 100, raising=False)
    return run_query


def test_stop_pairs_partitions_scale_with_pair_count(in_small_tasks):
    assert_rows_equal(
        in_small_tasks(proximity.block_stop_pairs, "fid", "stop_id"), PAIRS
    )


def test_weighted_access_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(planning.distance_weighted_access, "stops_per_1000")
    assert sum(10 * row.stops_per_1000 for row in actual) == pytest.approx(
        1_000 * len(IDS)
    )


def test_route_pairs_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(proximity.block_route_pairs, "fid", "route_id")
    assert_rows_equal(actual, PAIRS)


def test_shortest_distances_relaxes_only_tiles_with_seed_nodes(spark, little_memory):
    little_memory(graph.graphs, "relax")
    chain_df = spark.range(80_000).selectExpr(
        "id AS source", "id + 1 AS target", "if(id < 3, 2e3, 9e4) AS x", "2e3 AS y"
    )
    edges_df = chain_df.where("source != 2").withColumn("length", lit(5.0))
    result_df = graph.shortest_distances(
        edges_df, table(spark, "node bigint, distance double", [(0, 1.0)]), 800.0
    )
    assert_rows_equal(result_df.collect(), [(0, 1.0), (1, 6.0), (2, 11.0)])


def test_district_reach_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(
        planning.approx_district_reach, "served_rows", "distinct_stops"
    )
    assert_rows_equal(actual, [(40, 40)])


def test_route_catchments_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(
        proximity.route_catchments, "route_id", "block_rows", "dwellings"
    )
    assert_rows_equal(actual, [(n, 40, 400) for n in IDS])


def test_disks_are_pruned_in_bounded_batches(spark, little_memory):
    little_memory(disks, "outer_centres")
    # Place 40 centres on a circle in each cell so that every disk contributes to the union.
    x = "(id DIV 40 % 100) * 560 + 280 + 200 * cos(id % 40 * pi() / 20) AS x"
    y = "(id DIV 4000) * 560 + 280 + 200 * sin(id % 40 * pi() / 20) AS y"
    assert (
        buffers.outer_centres(spark.range(300_000).selectExpr(x, y), 800.0).count()
        == 300_000
    )


def test_vector_tiles_are_encoded_in_bounded_batches(spark, little_memory):
    little_memory(mvt, "pack_tiles")
    corners_df = spark.range(19_000).selectExpr(
        "1e6 + id % 100 / 100 AS x", "1e6 + id DIV 100 / 100 AS y"
    )
    triangles_df = corners_df.selectExpr(
        "'a' AS code",
        "array(array(array(x, y), array(x, y + 1), array(x + 1, y))) AS rings",
    )
    tiles_df = maps.build_vector_tiles(
        polygon_layer(triangles_df, "rings", 3116), "blocks", "code", [], [], range(15)
    )
    result_df = (
        tiles_df.where(F.length("tile") > 0).groupBy("zoom").agg(F.sum("features"))
    )
    assert sorted(result_df.collect()) == [(zoom, 19_000) for zoom in range(15)]


def test_add_route_layer_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(scores.add_route_layer, "fid", "rutas_count")
    assert_rows_equal(actual, [(n, 40) for n in IDS])


def test_route_length_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(
        proximity.route_length_in_catchment, "fid", "routes", "route_m"
    )
    assert sorted(actual) == [(n, 40, pytest.approx(400, abs=0.01)) for n in IDS]


def test_datum_shift_runs_once_per_batch_without_shuffle(spark):
    shifted_df = reproject(
        make_sample_blocks(spark).localCheckpoint(), OLD_SURVEY
    ).select("geometry.parts", "geometry.bbox.*")
    plan = shifted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and not re.search("Exchange|SINH", plan)


def test_datum_shift_preserves_empty_geometries_and_nulls_invalid_ones(spark):
    rings = [
        (1, []),
        (2, None),
        (3, [[[9e9, 0.0]]]),
        (4, [[[1e6]]]),
        (5, [[[1e6, 1e6, 2_600.0]]]),
    ]
    polygons_df = polygon_layer(
        table(spark, "fid int, rings array<array<array<double>>>", rings), "rings", 3116
    )
    actual = [
        row.parts
        for row in reproject(polygons_df, OLD_SURVEY)
        .orderBy("fid")
        .select("geometry.parts")
        .collect()
    ]
    assert actual == [
        [],
        None,
        None,
        None,
        [[pytest.approx([2_101_952.478, 2_066_283.013], abs=1e-3)]],
    ]


def test_nearest_computes_distances_without_shuffling_candidate_pairs(
    spark, as_on_a_cluster
):
    sites_df = layer(spark, "site", [point(250 * n, 0) for n in range(4)])
    features_df = layer(spark, "feature", [point(0, 30), point(750, 40)]).withColumn(
        "kind", lit("stop")
    )
    result_df = nearest.nearest(sites_df, "site", features_df, "feature", "kind", k=1)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\(site#.*feature#", plan)
    assert sorted(result_df.select("site", "feature").collect()) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]


def test_park_pairs_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(proximity.block_park_pairs, "fid", "park_id")
    assert_rows_equal(actual, PAIRS)


def test_coverage_history_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(
        planning.stop_coverage_history, "month_label", "served_rows", "count_sum"
    )
    assert_rows_equal(actual, [("2025-03", 40, 40 * 39)])


def test_counts_by_radius_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(
        proximity.counts_by_radius, "fid", "radius_m", "stop_count", "park_count"
    )
    assert_rows_equal(
        actual,
        [
            (n, radius, *2 * [40 if radius else 0])
            for n in IDS
            for radius in proximity.RADII_M
        ],
    )


def test_read_skips_repartition_with_one_file_per_core(spark, dense_tables, tmp_path):
    one_file = Tables(spark, dense_tables)
    many_files = Tables(spark, str(tmp_path))
    one_file.read("city_blocks").repartition(task_slots(spark)).write.parquet(
        many_files.path("city_blocks")
    )
    plans = [
        tables.blocks()._jdf.queryExecution().executedPlan().toString()
        for tables in (one_file, many_files)
    ]
    assert ["Exchange" in plan for plan in plans] == [True, False]
    assert sorted(many_files.blocks().collect()) == sorted(one_file.blocks().collect())


def test_listing_batch_partitions_scale_with_pair_count(in_small_tasks):
    actual = in_small_tasks(
        updates.stream_listing_access, "stop_count", "park_count", "nearest_stop_id"
    )
    assert_rows_equal(actual, [(40, 40, n) for n in IDS])


def test_weight_in_reach_skips_far_block_edges_at_buffer_boundary(monkeypatch):
    original_kernel = segments._stretch_near_edge
    batch_sizes = []

    def record_batch_size(along, across, length, distance):
        batch_sizes.append(len(length))
        return original_kernel(along, across, length, distance)

    monkeypatch.setattr(segments, "_stretch_near_edge", record_batch_size)
    # The circle around the corner at the origin passes through (640, 480).
    paths = pa.array([[box(-50.0, -50.0, 50.0, 50.0)], None])
    strips = pa.array(
        [[{"x1": 600.0, "y1": 480.0, "x2": 700.0, "y2": 480.0, "weight": 10.0}], None]
    )
    assert segments.weight_in_reach(paths, strips, 800.0).to_pylist() == pytest.approx(
        [4, 0]
    )
    assert sum(batch_sizes) == 1
    assert segments.packed_weight_in_reach(
        paths, segments.pack(strips), 800.0
    ).to_pylist() == pytest.approx([4, 0])


def test_stream_state_keeps_latest_entry_per_key():
    older = '-7 {"name":"z z"}'
    newer = '08 {"name":"a b"}'
    state_updates = []
    (latest_pdf,) = versions.newest_in_batches(
        [pd.DataFrame({"key": ["1", "1"], "entry": [newer, older]})]
    )
    state = SimpleNamespace(getOption=("07", "{}"), update=state_updates.append)
    (changes_pdf,) = versions.replace_older(("1",), [latest_pdf], state)
    assert changes_pdf.to_dict("records") == [{"value": '{"name":"a b"}', "old": "{}"}]
    assert state_updates == [("08", '{"name":"a b"}')]
