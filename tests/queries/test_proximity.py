"""Test the block proximity queries against brute-force edge-to-edge distances."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from blockreach.plans import proximity
from tests.support import plane
from tests.support.compare import assert_buffer, assert_rows_equal, checks
from tests.support.odd_rows import FIRST_ID
from tests.support.world import sum_by_code


def sort_in_block_order(rows, world):
    by_fid = {row["fid"]: row for row in rows}
    assert len(by_fid) == len(rows) == len(world.blocks)
    return [by_fid[fid] for fid in world.fids]


def compute_catchments(world, table):
    """Yield each distinct feature's ID, geometry and catchment counts (block rows, dwellings and districts)."""
    catchments = defaultdict(list)
    for block, nearby in zip(world.blocks, world.near_ids(table)):
        for key in nearby:
            catchments[key].append(block)
    for key, shape in world.shapes_by_id(table).items():
        districts = {block["district_code"] for block in catchments[key]} - {None}
        yield key, shape, [
            len(catchments[key]),
            sum(block["dwellings"] or 0 for block in catchments[key]),
            len(districts),
        ]


def compute_weight_bounds(world, rows, points, weights):
    """Yield each sampled row with the total weight of the points within 798 m and within 802 m of its block.

    The sample covers all edge-case blocks and about 150 others. Blocks without usable geometry get zero bounds.
    """
    order = np.argsort(points[:, 0])
    points = points[order]
    weights = weights[order]
    stride = max(len(rows) // 150, 1)
    for n, (row, block) in enumerate(
        zip(sort_in_block_order(rows, world), world.shapes("city_blocks"))
    ):
        if block is None:
            yield row, 0, 0
        elif n % stride == 0 or row["fid"] >= FIRST_ID:
            x_slice = slice(
                *np.searchsorted(points[:, 0], [block.box[0] - 803, block.box[2] + 803])
            )
            distances = plane.distance_to_nearest(points[x_slice], [block], 803)
            yield row, weights[x_slice][distances <= 798].sum(), weights[x_slice][
                distances <= 802
            ].sum()


@checks(proximity.count_stops_near_blocks)
def test_stop_counts_are_summed_by_code(rows, world):
    assert_rows_equal(
        rows,
        [
            (*list(b.values())[:5], n)
            for b, n in zip(world.blocks, world.code_counts("bus_stops"))
        ],
    )


@checks(proximity.count_stops_on_buffers)
def test_stops_are_counted_within_stored_buffers(rows, world):
    rows, stops, counts = (
        sort_in_block_order(rows, world),
        world.shapes("bus_stops"),
        [],
    )
    for row, block in zip(rows, world.shapes("city_blocks")):
        assert (row["rings"] is None) == (row["area_m2"] is None) == (block is None)
        if block:
            assert_buffer(row, [block])
        counts.append(
            len(
                stops.near(
                    block and plane.Shape("polygon", list(map(np.array, row["rings"]))),
                    0,
                )
            )
        )
    codes = [block["mancodigo"] for block in world.blocks]
    assert [(row["mancodigo"], row["sitp_count"]) for row in rows] == list(
        zip(codes, sum_by_code(codes, counts, 1))
    )


@checks(proximity.block_stop_pairs)
def test_block_stop_pairs(rows, world):
    expected = []
    for block, nearby in zip(world.blocks, world.near("bus_stops")):
        matches = [
            (world["bus_stops"][n]["stop_id"], distance)
            for n, distance in nearby.items()
        ]
        expected += [
            (block["fid"], block["mancodigo"], *match)
            for match in matches or [(None, None)]
        ]
    assert_rows_equal(rows, expected)


@checks(proximity.block_park_pairs)
def test_block_park_pairs(rows, world):
    matches = zip(world.fids, world.near_ids("parks"))
    assert_rows_equal(
        rows,
        [
            (fid, park, distance, distance == 0)
            for fid, nearby in matches
            for park, distance in nearby.items()
        ],
    )


@checks(proximity.block_route_pairs)
def test_block_route_pairs(rows, world):
    matches = zip(world.fids, world.near_ids("bus_routes"))
    assert_rows_equal(
        rows,
        [
            (fid, *match)
            for fid, nearby in matches
            for match in nearby.items() or [(None, None)]
        ],
    )


@checks(proximity.route_catchments)
def test_route_catchments(rows, world):
    assert_rows_equal(
        rows,
        [
            (key, line and line.length, *counts)
            for key, line, counts in compute_catchments(world, "bus_routes")
        ],
    )


@checks(proximity.park_catchments)
def test_park_catchments(rows, world):
    actual = {row["park_id"]: list(row.values())[1:] for row in rows}
    assert len(actual) == len(rows)
    for key, park, counts in compute_catchments(world, "parks"):
        area, *metrics = actual.pop(key)
        assert area == pytest.approx(park.area() if park else 0.0, rel=1e-4)
        assert metrics == [*counts, area / counts[1] if counts[1] > 0 else None]
    assert not actual


@checks(proximity.route_length_in_catchment)
def test_route_lengths_match_dense_point_sampling(rows, world):
    assert [row["routes"] for row in sort_in_block_order(rows, world)] == list(
        map(len, world.near_ids("bus_routes"))
    )
    lines = {
        row["route_id"]: line
        for row, line in zip(world["bus_routes"], world.shapes("bus_routes"))
        if line
    }
    points, weights = [], []
    for start, end in np.concatenate([line.edges for line in lines.values()]).reshape(
        -1, 2, 2
    ):
        length = np.hypot(*(end - start))
        steps = int(length) + 1
        points.append(start + (end - start) * (np.arange(steps)[:, None] + 0.5) / steps)
        weights.append(np.full(steps, length / steps))
    for row, lower, upper in compute_weight_bounds(
        world, rows, np.concatenate(points), np.concatenate(weights)
    ):
        assert lower - 0.01 <= row["route_m"] <= upper + 0.01, row


@checks(proximity.park_area_in_catchment)
def test_park_areas_match_raster_estimate(rows, world):
    assert [row["park_count"] for row in sort_in_block_order(rows, world)] == list(
        map(len, world.near_ids("parks"))
    )
    cell_size = 1.5
    cells = np.concatenate(
        [park.raster(cell_size) for park in world.shapes("parks") if park]
    )
    cells = np.unique(cells.view(complex)).view(float).reshape(-1, 2)
    for row, lower, upper in compute_weight_bounds(
        world, rows, cells, np.full(len(cells), cell_size**2)
    ):
        assert 0.99 * lower - 30 <= row["park_m2"] <= 1.01 * upper + 30, row
    assert all(row["park_m2"] == 0 for row in rows if row["park_count"] == 0)


@checks(proximity.stop_coverage_share)
def test_coverage_shares_match_raster_estimate(rows, world):
    stops = world.shapes("bus_stops")
    matches = world.near("bus_stops", 402)
    for row, block, nearby in zip(
        sort_in_block_order(rows, world), world.shapes("city_blocks"), matches
    ):
        area = block.area() if block else 0
        assert row["area_m2"] == pytest.approx(area, rel=1e-4, abs=1e-3)
        if area < 1:
            assert row["covered_share"] is None
        elif not nearby:
            assert row["covered_share"] == 0
        elif any(
            stops[n].distance_to_points(block.vertices).max() <= 398 for n in nearby
        ):
            assert row["covered_share"] == 1
        else:
            distances = plane.distance_to_nearest(
                block.raster(area**0.5 / 200), [stops[n] for n in nearby], 401
            )
            assert row["covered_share"] == pytest.approx(
                np.mean(distances <= 400), abs=0.01
            ), row


@checks(proximity.counts_by_radius)
def test_counts_by_radius(rows, world):
    expected = []
    for fid, *layers in zip(
        world.fids, world.near("bus_stops", 1200), world.near("parks", 1200)
    ):
        for radius in proximity.RADII_M:
            expected.append(
                (
                    fid,
                    radius,
                    *(sum(d <= radius for d in nearby.values()) for nearby in layers),
                )
            )
    assert_rows_equal(rows, expected)


@checks(proximity.park_counts_by_kind)
def test_counts_by_kind(rows, world):
    expected = []
    for fid, nearby in zip(world.fids, world.near("parks")):
        kinds = Counter(
            (world["parks"][n]["park_kind"] or "").strip(" ").lower() for n in nearby
        )
        known_counts = [
            kinds[kind] for kind in ("pocket", "local", "zonal", "linear", "regional")
        ]
        expected.append(
            (
                fid,
                *known_counts,
                len(nearby) - sum(known_counts),
                len(nearby),
                sum(map(bool, known_counts)),
            )
        )
    assert_rows_equal(rows, expected)


@checks(proximity.nearest_amenities)
def test_finds_three_nearest_amenities_without_distance_limit(rows, world):
    expected = []
    for layer, table in (("stops", "bus_stops"), ("parks", "parks")):
        features = {
            key: shape for key, shape in world.shapes_by_id(table).items() if shape
        }
        ids = list(features)
        boxes = plane.ShapeCollection(features.values()).boxes
        for fid, block in zip(world.fids, world.shapes("city_blocks")):
            nearest, bbox_distances = [], (
                plane.distance_to_boxes(block.box, boxes) if block else []
            )
            for n in np.argsort(bbox_distances):
                if len(nearest) == 3 and bbox_distances[n] > nearest[-1][0] + 1e-3:
                    break
                nearest = sorted(
                    [*nearest, (round(block.distance(features[ids[n]]), 6), ids[n])]
                )[:3]
            expected += [
                (fid, layer, rank, feature, distance)
                for rank, (distance, feature) in enumerate(nearest, 1)
            ]
    assert_rows_equal(rows, expected)


@checks(proximity.approx_amenity_counts)
def test_approx_counts_are_bounded_by_exact_counts(rows, world):
    for column, table in (("stop_count", "bus_stops"), ("park_count", "parks")):
        features = world.shapes(table)
        for row, block in zip(
            sort_in_block_order(rows, world), world.shapes("city_blocks")
        ):
            assert (
                features.count_near(block, 1_800)
                <= row[column]
                <= features.count_near(block, 2_200)
            ), row
