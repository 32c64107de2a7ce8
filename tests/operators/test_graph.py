"""Tests that graph algorithms return complete results when edges are split across many partitions."""

import random

from blockreach.operators import graph
from tests.support.compare import assert_rows_equal
from tests.support.samples import table
from tests.support.world import group_by_key

EDGES_SCHEMA = "source bigint, target bigint, place double"


def test_connected_components_handles_long_chains_without_locality(spark):
    rng = random.Random(1)
    chains = [list(range(600)), rng.sample(range(-500, 0), 500), [2**62, -(2**62)]]
    edges = [(a, b, rng.random()) for chain in chains for a, b in zip(chain, chain[1:])]
    result = graph.connected_components(
        table(spark, EDGES_SCHEMA, [*edges, (9, 9, 0.0)]), links_per_task=150
    )
    components = group_by_key(result.collect(), lambda row: row.component).values()
    assert sorted(
        sorted(row.node for row in members) for members in components
    ) == sorted(map(sorted, chains))


def test_connected_components_is_empty_without_edges(spark):
    assert graph.connected_components(table(spark, EDGES_SCHEMA, [])).isEmpty()


def test_shortest_distances_converge_when_tile_is_split(spark):
    edges = [
        (n, n + direction, 100.0 * n, 0.0, 100.0)
        for n in range(36, 48)
        for direction in (-1, 1)
    ]
    edges = table(
        spark, "source bigint, target bigint, x double, y double, length double", edges
    )
    seeds = table(
        spark, "node bigint, distance double", [(37, 300.0), (37, 350.0), (47, 900.0)]
    )
    expected = [(node, 300.0 + 100 * abs(node - 37)) for node in range(35, 43)]
    assert_rows_equal(
        graph.shortest_distances(edges, seeds, 800.0, steps_per_tile=8).collect(),
        expected,
    )


def test_shortest_hop_counts_traverse_shared_groups(spark, as_on_a_cluster):
    members = [
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (4, "b"),
        (4, "c"),
        (5, "c"),
        (6, "d"),
        (7, "d"),
    ]
    result = graph.shortest_hop_counts(
        table(spark, "node int, group string", members),
        table(spark, "node int", [(1,), (9,)]),
    )
    assert dict(result.collect()) == {1: 0, 9: 0, 2: 1, 3: 1, 4: 2, 5: 3}
