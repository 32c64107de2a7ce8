"""Test the planning queries against standard graph algorithms run on brute-force distances."""

import heapq
import math
from collections import Counter, defaultdict

import numpy as np

from blockreach.plans import planning
from tests.support.compare import assert_rows_equal, checks
from tests.support.world import find_connected_components, group_by_key


def homes(block):
    return max(block["dwellings"] or 0, 0)


def get_usable_blocks(world):
    return [n for n, shape in enumerate(world.shapes("city_blocks")) if shape]


def get_unserved_blocks(world):
    return [n for n in get_usable_blocks(world) if not world.near("bus_stops")[n]]


def index_by_usable_stop(world, matches):
    return {
        row["stop_id"]: nearby
        for row, s, nearby in zip(
            world["bus_stops"], world.shapes("bus_stops"), matches
        )
        if s
    }


def get_stored_total(world, block_index):
    score_pair = world.stored_scores(world.blocks[block_index])
    return None if None in score_pair else sum(score_pair)


@checks(planning.coverage_rollup)
def test_coverage_rollup(rows, world):
    groups = defaultdict(list)
    for block, stops, parks in zip(
        world.blocks, world.counts("bus_stops"), world.counts("parks")
    ):
        district, dwellings = block["district_code"], block["dwellings"] or 0
        measures = [
            1,
            *(
                dwellings * factor
                for factor in (1, stops > 0, parks > 0, stops * parks > 0, stops, parks)
            ),
        ]
        for key in (
            ("sector", district, block["sector_code"]),
            ("district", district, None),
            ("all", None, None),
        ):
            groups[key].append(measures)
    expected = []
    for key, measures in groups.items():
        *sums, stops, parks = map(sum, zip(*measures))
        expected.append(
            (
                *key,
                *sums,
                *(total / sums[1] if sums[1] else None for total in (stops, parks)),
            )
        )
    assert_rows_equal(rows, expected)


@checks(planning.access_inequality)
def test_gini_equals_half_the_relative_mean_absolute_difference(rows, world):
    expected = []
    for layer, table in (("stops", "bus_stops"), ("parks", "parks")):
        districts = group_by_key(
            zip(world.blocks, world.counts(table)),
            lambda pair: pair[0]["district_code"],
        )
        for district, members in districts.items():
            weights, counts = np.array(
                [(homes(block), count) for block, count in members], float
            ).T
            total = weights.sum()
            weighted_sum = weights @ counts
            gini = (
                weights
                @ np.abs(counts[:, None] - counts)
                @ weights
                / (2 * total * weighted_sum)
                if weighted_sum
                else None
            )
            expected.append(
                (
                    district,
                    layer,
                    int(total),
                    weighted_sum / total if total else None,
                    gini,
                )
            )
    assert_rows_equal(rows, expected, tolerance=1e-9)


@checks(planning.approx_district_reach)
def test_district_reach(rows, world):
    districts = group_by_key(
        zip(world.blocks, world.near_ids("bus_stops")),
        lambda pair: pair[0]["district_code"],
    )
    assert Counter(row["district_code"] for row in rows) == Counter(list(districts))
    for row in rows:
        served = [nearby for _, nearby in districts[row["district_code"]] if nearby]
        assert (row["served_rows"], row["distinct_stops"]) == (
            len(served),
            len(set().union(*served)),
        )
        nearest = np.array([min(nearby.values()) for nearby in served])
        for quantile, value in ((0.5, row["p50_m"]), (0.9, row["p90_m"])):
            assert (value is None) == (not served)
            if served:
                assert np.mean(nearest <= value + 1e-3) >= quantile - 0.01
                assert np.mean(nearest < value - 1e-3) <= quantile + 0.01


@checks(planning.stop_catchment_load)
def test_stop_loads(rows, world):
    loads = {stop["stop_id"]: (0, 0, 0.0, 0, 0) for stop in world["bus_stops"]}
    for block, nearby in zip(world.blocks, world.near_ids("bus_stops")):
        dwellings = block["dwellings"] or 0
        is_exclusive = len(nearby) == 1
        for stop in nearby:
            loads[stop] = tuple(
                map(
                    sum,
                    zip(
                        loads[stop],
                        (
                            1,
                            dwellings,
                            dwellings / len(nearby),
                            is_exclusive,
                            dwellings * is_exclusive,
                        ),
                    ),
                )
            )
    assert_rows_equal(rows, [(stop, *load) for stop, load in loads.items()])


@checks(planning.distance_weighted_access)
def test_weighted_access(rows, world):
    weights = [
        {stop: 1 - d / 1600 for stop, d in nearby.items()}
        for nearby in world.near_ids("bus_stops")
    ]
    demand = Counter()
    for block, nearby in zip(world.blocks, weights):
        demand.update({stop: weight * homes(block) for stop, weight in nearby.items()})
    shares = [
        1000.0 * sum(w / demand[stop] for stop, w in nearby.items() if demand[stop])
        for nearby in weights
    ]
    assert_rows_equal(
        rows,
        zip(world.fids, (float(sum(nearby.values())) for nearby in weights), shares),
        tolerance=1e-6,
    )


@checks(planning.stop_hubs)
def test_stop_hubs_match_dbscan(rows, world):
    neighbours = index_by_usable_stop(
        world, world.near_ids("bus_stops", 60, "bus_stops")
    )
    core_stops = {
        stop: nearby for stop, nearby in neighbours.items() if len(nearby) >= 4
    }
    hubs = {
        stop: min(hub) for hub in find_connected_components(core_stops) for stop in hub
    }
    expected = []
    for stop, nearby in neighbours.items():
        hub = min((hubs[other] for other in nearby if other in hubs), default=None)
        expected.append(
            (
                stop,
                len(nearby),
                "core" if stop in core_stops else "single" if hub is None else "border",
                hub,
            )
        )
    assert_rows_equal(rows, expected)


@checks(planning.rides_to_regional_park)
def test_ride_counts_match_breadth_first_search(rows, world):
    regional_ids = {
        row["park_id"]
        for row in world["parks"]
        if (row["park_kind"] or "").strip(" ").lower() == "regional"
    }
    routes = index_by_usable_stop(world, world.near_ids("bus_routes", 30, "bus_stops"))
    parks = index_by_usable_stop(world, world.near_ids("parks", 100, "bus_stops"))
    rides, frontier, depth = (
        {},
        [stop for stop in parks if regional_ids & set(parks[stop])],
        0,
    )
    while frontier:
        rides |= dict.fromkeys(frontier, depth)
        frontier_routes = {route for stop in frontier for route in routes[stop]}
        frontier, depth = [
            stop
            for stop in routes
            if stop not in rides and frontier_routes & set(routes[stop])
        ], depth + 1
    assert_rows_equal(
        rows, [(stop, len(nearby), rides.get(stop)) for stop, nearby in routes.items()]
    )


@checks(planning.underserved_zones)
def test_underserved_zones(rows, world):
    expected = []
    for zone in find_connected_components(
        {n: world.near("city_blocks", 40)[n] for n in get_unserved_blocks(world)}
    ):
        blocks = [world.blocks[n] for n in zone]
        summary = (
            min(block["fid"] for block in blocks),
            len(blocks),
            sum(block["dwellings"] or 0 for block in blocks),
        )
        expected += [(block["fid"], *summary) for block in blocks]
    assert_rows_equal(rows, expected)


@checks(planning.propose_new_stops)
def test_proposed_stops_match_greedy_max_coverage(rows, world):
    shapes, expected = world.shapes("city_blocks"), []
    for district, members in group_by_key(
        get_unserved_blocks(world), lambda n: world.blocks[n]["district_code"]
    ).items():
        members.sort(key=lambda n: world.blocks[n]["fid"])
        sites = np.array([shapes[n].centre for n in members])
        dwellings = np.array([homes(world.blocks[n]) for n in members])
        coverage = np.array(
            [shapes[n].distance_to_points(sites) <= 800 for n in members]
        )
        for rank in range(1, 6):
            gains = dwellings @ coverage
            site = int(gains.argmax())
            if gains[site] > 0:
                fid = world.blocks[members[site]]["fid"]
                expected.append(
                    (
                        district,
                        rank,
                        fid,
                        int(gains[site]),
                        int(coverage[:, site].sum()),
                    )
                )
                coverage[coverage[:, site].copy()] = False
    assert_rows_equal(rows, expected)


@checks(planning.walking_distance_to_stop)
def test_walking_distances_match_dijkstra(rows, world):
    shapes = world.shapes("city_blocks")
    stops = world.shapes("bus_stops")
    distances = {}
    nearby_stops = world.near("bus_stops", 40)
    queue = sorted(
        (math.dist(shapes[n].centre, stops[m].centre), n)
        for n in get_usable_blocks(world)
        for m in nearby_stops[n]
    )
    while queue and queue[0][0] <= 800:
        distance, n = heapq.heappop(queue)
        if n not in distances:
            distances[n] = distance
            for m in world.near("city_blocks", 40)[n]:
                heapq.heappush(
                    queue, (distance + math.dist(shapes[n].centre, shapes[m].centre), m)
                )
    assert_rows_equal(
        rows,
        [
            (world.blocks[n]["fid"], distances.get(n), n in distances)
            for n in get_usable_blocks(world)
        ],
    )


@checks(planning.stop_coverage_history)
def test_coverage_history_matches_full_recompute_per_month(rows, world):
    expected = []
    for month in {f"{edit['edited_at']:%Y-%m}" for edit in world.valid_edits}:
        stops = world.stops_after(
            [
                edit
                for edit in world.valid_edits
                if f"{edit['edited_at']:%Y-%m}" <= month
            ]
        )
        districts = group_by_key(
            zip(world.blocks, world.count_points(stops)),
            lambda pair: pair[0]["district_code"],
        )
        for district, members in districts.items():
            served = [block["dwellings"] or 0 for block, count in members if count]
            expected.append(
                (
                    month,
                    district,
                    len(served),
                    sum(served),
                    sum(count for _, count in members),
                )
            )
    assert_rows_equal(rows, expected)


@checks(planning.score_heat_grid)
def test_heat_grid(rows, world):
    cells = defaultdict(list)
    for n in get_usable_blocks(world):
        for cell_size in (500, 2_000, 8_000):
            x, y = (
                math.floor(coord / cell_size)
                for coord in world.shapes("city_blocks")[n].centre
            )
            cells[cell_size, x, y].append(get_stored_total(world, n))
    expected = []
    for cell, totals in cells.items():
        non_null = [total for total in totals if total is not None]
        mean = sum(non_null) / len(non_null) if non_null else None
        expected.append(
            (*cell, len(totals), len(non_null), mean, max(non_null, default=None))
        )
    assert_rows_equal(rows, expected)


@checks(planning.score_hot_spots)
def test_hot_spots(rows, world):
    members = [
        n for n in get_usable_blocks(world) if get_stored_total(world, n) is not None
    ]
    values = np.array([get_stored_total(world, n) for n in members])
    centres = np.array([world.shapes("city_blocks")[n].centre for n in members])
    count = len(members)
    mean = values.mean()
    stddev = values.std()
    expected = []
    for n, centre in zip(members, centres):
        nearby = values[np.hypot(*(centres - centre).T) <= 300]
        z = (nearby.sum() - len(nearby) * mean) / (
            stddev * math.sqrt(len(nearby) * (count - len(nearby)) / (count - 1))
        )
        label = "hot" if z >= 1.96 else "cold" if z <= -1.96 else "none"
        expected.append((world.blocks[n]["fid"], len(nearby), z, label))
    assert_rows_equal(rows, expected, tolerance=1e-8)


@checks(planning.delineate_access_regions)
def test_regions_are_connected_homogeneous_and_balanced(rows, world):
    fids = world.fids
    nearby = world.near("city_blocks", 40)
    neighbours = {
        fids[n]: [fids[m] for m in nearby[n]] for n in get_usable_blocks(world)
    }
    towns = [
        (fid, min(town))
        for town in find_connected_components(neighbours)
        for fid in town
    ]
    assert_rows_equal([(row["fid"], row["town_id"]) for row in rows], towns)

    regions = group_by_key(rows, lambda row: row["region_id"])
    target = planning.REGION_DWELLINGS
    for region, members in regions.items():
        assert (
            len(
                find_connected_components(
                    {row["fid"]: neighbours[row["fid"]] for row in members}
                )
            )
            == 1
        )
        assert region == min(row["fid"] for row in members)
        assert (members[0]["region_rows"], members[0]["region_dwellings"]) == (
            len(members),
            sum(map(homes, members)),
        )

    split_towns = [
        town
        for town in group_by_key(regions.values(), lambda r: r[0]["town_id"]).values()
        if len(town) > 1
    ]
    sizes = [
        r[0]["region_dwellings"]
        for town in split_towns
        for r in town
        if max(map(homes, r)) < target
    ]
    assert [size for size in sizes if not 0.4 * target <= size <= 2.5 * target] == []
    for name in ("sitp_score", "parques_score"):
        score_pairs = np.array(
            [
                (row[name], row[f"region_{name}"])
                for row in rows
                if row[name] is not None
            ]
        )
        assert np.var(score_pairs[:, 0] - score_pairs[:, 1]) < 0.5 * np.var(
            score_pairs[:, 0]
        )


@checks(planning.block_access_types)
def test_access_type_clusters_are_converged_and_compact(rows, world):
    members = get_usable_blocks(world)
    stops = world.counts("bus_stops")
    parks = world.counts("parks")
    expected = [(world.blocks[n]["fid"], stops[n], parks[n]) for n in members]
    assert_rows_equal([list(row.values())[:3] for row in rows], expected)

    features = np.log1p([(stops[n], parks[n], homes(world.blocks[n])) for n in members])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    type_by_fid = {row["fid"]: row["block_type"] for row in rows}
    labels = np.array([type_by_fid[fid] for fid, *_ in expected]) - 1
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (features**2).sum()
    )
