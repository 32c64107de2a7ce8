"""Tests that results stay complete and stored rows scale linearly when many shapes share a tile or location."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from blockreach.kernels import mvt
from blockreach.operators import maps, neighbourhoods, transit
from blockreach.operators.regions import build_access_regions
from tests.queries.test_exports import decode_tile_features
from tests.support import plane
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import box
from tests.support.samples import as_shape, layer, point, polygon


def make_overlapping_polygons(count, seed=0):
    rng = random.Random(seed)
    return [
        polygon(box(rng.uniform(0, 30), rng.uniform(0, 30), 80, 80))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def strewn():
    """Clusters of tiny blocks, so sparse that many clusters connect only through non-representative blocks."""
    rng = random.Random(3)
    origins = [(rng.uniform(0, 900), rng.uniform(0, 120)) for _ in range(26)]
    blocks = [
        polygon(box(x + rng.uniform(0, 22), y + rng.uniform(0, 22), 2, 2))
        for x, y in origins
        for _ in range(5)
    ]
    shapes = plane.ShapeCollection(map(as_shape, blocks))
    return (
        blocks,
        shapes,
        np.array([[a.distance(b) <= 40 for b in shapes] for a in shapes]),
    )


def test_region_sizes_stay_within_bounds_when_tiles_are_split(spark):
    town = layer(
        spark,
        "fid",
        [polygon(box(100 * (n % 40), 100 * (n // 40), 80, 80)) for n in range(1_600)],
    )
    town = town.selectExpr(
        "*", "600 AS homes", "3D AS stops", "double(fid % 40 DIV 10) AS parks"
    )
    rows = build_access_regions(
        town, "fid", "homes", ["stops", "parks"], 4_000, areas_per_task=150
    ).collect()
    assert len(rows) == 1_600 and {row.town_id for row in rows} == {1}
    assert all(
        1_600 <= 600 * num_blocks <= 10_000
        for num_blocks in Counter(row.region_id for row in rows).values()
    )


def test_link_count_scales_linearly_with_overlapping_blocks(spark):
    small_df, large_df = (
        neighbourhoods.BlockNetwork.of(
            layer(spark, "fid", make_overlapping_polygons(n)), "fid", 40
        ).links()
        for n in (250, 1_000)
    )
    assert large_df.count() < 5 * small_df.count() < 5 * 10 * 250


def test_zones_connect_clusters_with_non_adjacent_representatives(
    spark, as_on_a_cluster, strewn
):
    blocks, _, adjacency = strewn
    connected = np.linalg.matrix_power(adjacency, len(adjacency))
    result = neighbourhoods.connected_zones(
        layer(spark, "fid", blocks).withColumn("n", lit(2)), "fid", "n"
    )
    expected = [
        (n, row.argmax() + 1, row.sum(), 2 * row.sum())
        for n, row in enumerate(connected, 1)
    ]
    assert_rows_equal(result.collect(), expected)


def test_walking_distances_use_edges_between_non_representative_blocks(spark, strewn):
    blocks, shapes, adjacency = strewn
    stops = [point(*block[1][0][0]) for block in blocks[::30]]
    centres = np.array([shape.centre for shape in shapes])
    edge_lengths = np.where(
        adjacency, np.linalg.norm(centres[:, None] - centres, axis=2), np.inf
    )
    distances = np.full(len(blocks), np.inf)
    for stop in map(as_shape, stops):
        in_range = [shape.distance(stop) <= 40 for shape in shapes]
        distances = np.minimum(
            distances,
            np.where(in_range, np.linalg.norm(centres - stop.centre, axis=1), np.inf),
        )
    for _ in blocks:
        distances = (edge_lengths + distances).min(axis=1)
    result = neighbourhoods.walking_distances(
        layer(spark, "fid", blocks), "fid", layer(spark, "id", stops), 120.0
    )
    assert_rows_equal(
        result.collect(),
        [
            (n, length if length <= 120 else None)
            for n, length in enumerate(distances, 1)
        ],
    )


def test_walking_distances_avoid_self_join_of_overlapping_blocks(spark, monkeypatch):
    original_pairs_within = neighbourhoods.pairs_within
    pair_counts = []

    def pairs_within_spy(*args):
        pair_counts.append((pairs := original_pairs_within(*args)).count())
        return pairs

    # Only the long first block is within range of the stop. All the overlapping blocks are at its opposite end.
    blocks = [polygon(box(-200, 0, 195, 100)), *make_overlapping_polygons(1_000)]
    stop = point(-210, 50)
    monkeypatch.setattr(neighbourhoods, "pairs_within", pairs_within_spy)
    result = neighbourhoods.walking_distances(
        layer(spark, "fid", blocks), "fid", layer(spark, "id", [stop]), 800.0
    )
    centres = np.array([as_shape(block).centre for block in blocks])
    assert_rows_equal(
        result.collect(),
        list(enumerate(107.5 + np.linalg.norm(centres - centres[0], axis=1), 1)),
    )
    assert sum(pair_counts) < 12 * len(blocks)


def test_selected_site_reduces_marginal_gains_only_within_its_group(
    spark, as_on_a_cluster
):
    blocks = layer(
        spark, "fid", [polygon(box(500 * (n % 5), 0, 10, 10)) for n in range(6)]
    )
    blocks = blocks.selectExpr(
        "*",
        "if(fid < 6, NULL, 'b') AS district",
        "array(5, 1, 5, 1, 2, 7)[fid - 1] AS dwellings",
    )
    result = transit.choose_sites(blocks, "fid", "district", 800, picks=2)
    assert_rows_equal(
        result.collect(), [(None, 1, 2, 11, 3), (None, 2, 4, 3, 2), ("b", 1, 6, 7, 1)]
    )


def test_vector_tiles_are_unique_complete_and_clipped(spark):
    tiny_polygons = [
        polygon(box(n % 150 * 2, n // 150 * 2, 0.01 + n % 2, 0.01 + n % 2))
        for n in range(22_000)
    ]
    belt = polygon(
        box(-9_000, -9_000, 18_000, 18_000), box(-6_000, -6_000, 12_000, 12_000)
    )
    shapes = layer(spark, "fid", [belt, polygon([[9, 9], [50, 50]]), *tiny_polygons])
    shapes = shapes.selectExpr("*", "string(fid = 1) AS belt")
    tiles = (
        maps.build_vector_tiles(shapes, "blocks", "belt", [], [8], [14])
        .filter("zoom = 14")
        .collect()
    )
    assert len({(tile.tile_x, tile.tile_y) for tile in tiles}) == len(tiles)
    assert max(tile.features for tile in tiles) == 22_001

    parts = [
        rings
        for tile in tiles
        for properties, rings in decode_tile_features(tile)
        if properties["belt"] == "true"
    ]
    pixels = np.concatenate([ring for rings in parts for ring in rings])
    assert (pixels.min(), pixels.max()) == (-mvt.MARGIN, mvt.EXTENT + mvt.MARGIN)
    clipped_areas = [
        sum(plane.signed_area(ring.clip(0, mvt.EXTENT)) for ring in rings)
        for rings in parts
    ]
    metres_per_pixel = 40_075_017 * np.cos(np.radians(4.6)) / 2**14 / mvt.EXTENT
    assert sum(clipped_areas) * metres_per_pixel**2 == pytest.approx(
        18_000**2 - 12_000**2, rel=0.01
    )
