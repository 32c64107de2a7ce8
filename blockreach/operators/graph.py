"""Connected components and shortest paths on edge lists.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor costs at most
part of one iteration.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline_outer,
    lit,
    struct,
)

from blockreach.functions.batches import (
    MAX_ELEMENTS_PER_SLICE,
    apply_arrow_kernel_sliced,
)
from blockreach.kernels import graphs
from blockreach.operators.grid import with_halo_tiles
from blockreach.operators.skew import skew_join, split_groups
from blockreach.session import repartition_for_tasks, materialize

_EDGES_PER_TASK = 250_000
_EDGES_PER_TILE = 250_000
_TILE_SIZE_FACTOR = 5
_TILE_PARTITION_KEYS = ("tile_x", "tile_y", "piece")
_ROOTS_SCHEMA = "node bigint, root bigint, place double"
_DISTANCES_TYPE = "array<struct<node: bigint, distance: double>>"


def connected_components(
    edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` has the bigint columns ``source`` and ``target``, and a double locality key ``place`` that is similar
    for nearby edges, such as an x coordinate. Each iteration range-partitions by ``place`` and merges components
    within each partition; only nodes seen in several partitions produce edges for the next iteration. The number
    of iterations is logarithmic in the graph's size and does not grow with its diameter.
    """
    edges = materialize(
        edges.filter("source != target").select("source", "target", "place")
    )
    mappings = []
    while edge_count := edges.count():
        collapse = functools.partial(graphs.collapse, seed=len(mappings))
        if edge_count < min(links_per_task, graphs.MAX_EDGES_PER_BATCH):
            roots = edges.coalesce(1).mapInArrow(collapse, _ROOTS_SCHEMA)
            mappings.append(materialize(roots.selectExpr("node", "root AS component")))
            break
        partitioned = edges.repartitionByRange(
            edge_count // links_per_task + 1, "place", "source"
        )
        roots = materialize(partitioned.mapInArrow(collapse, _ROOTS_SCHEMA))
        mappings.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        conflicting_roots = roots.join(mappings[-1], "node").filter("root != component")
        edges = conflicting_roots.groupBy(
            col("root").alias("source"), col("component").alias("target")
        )
        edges = materialize(edges.agg(F.min("place").alias("place")))

    labels = (
        mappings.pop()
        if mappings
        else edges.selectExpr("source AS node", "target AS component")
    )
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping,
            labels.selectExpr("node AS component", "component AS final"),
            ["component"],
            ["node"],
        )
        labels = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def summarise_components(
    nodes: DataFrame, edges: DataFrame, *aggregations: Column
) -> DataFrame:
    """Add to each ``node`` the given aggregates over its component. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    return skew_join(
        labelled,
        labelled.groupBy("component").agg(*aggregations),
        ["component"],
        ["node"],
    ).drop("component")


def shortest_distances(
    edges: DataFrame,
    seeds: DataFrame,
    max_distance: float,
    steps_per_tile: int = _EDGES_PER_TILE,
) -> DataFrame:
    """Return each ``node`` within ``max_distance`` of a seed, with its shortest ``distance``.

    ``seeds`` holds each seed node's initial ``distance``. ``edges`` has ``source``, ``target``, the source's position
    ``x``, ``y`` and a ``length`` of at least the straight-line distance. A path within ``max_distance`` therefore stays
    inside a tile with a halo of that width, so one pass over the tiles is exact. Passes repeat until convergence only
    if a skewed tile had to be split. ``edges`` is scanned several times, but only edges near a seed are shuffled.
    """
    tiled = with_halo_tiles(
        edges.filter(col("length") <= max_distance),
        _TILE_SIZE_FACTOR * max_distance,
        max_distance,
    )
    tiled = split_groups(
        tiled, ["tile_x", "tile_y"], ["source", "target"], steps_per_tile
    )
    distances = materialize(
        seeds.filter(col("distance") <= max_distance)
        .groupBy("node")
        .agg(F.min("distance").alias("distance"))
    )
    while True:
        relaxed = _relax_in_tiles(
            tiled.select(*_TILE_PARTITION_KEYS, "source", "target", "length"),
            distances,
            max_distance,
        )
        distances = relaxed.filter("node IS NOT NULL").select("node", "distance")
        if not relaxed.selectExpr(
            "bool_or(split) AND bool_or(NOT distance <=> before)"
        ).first()[0]:
            return distances


def _relax_in_tiles(
    edges: DataFrame, distances: DataFrame, max_distance: float
) -> DataFrame:
    """Run one relaxation pass and return each node's new ``distance`` and its previous one as ``before``.

    ``split`` flags whether a tile was split. Each known distance is passed once to each piece of a tile, as a self-loop.
    """
    self_loops = distances.selectExpr(
        "node AS source", "node AS target", "0D AS length", "distance AS known"
    )
    tile_seeds = materialize(
        skew_join(
            edges.select(*_TILE_PARTITION_KEYS, "source").distinct(),
            self_loops,
            ["source"],
            _TILE_PARTITION_KEYS,
            "inner",
        )
    )
    active_tiles = materialize(tile_seeds.select(*_TILE_PARTITION_KEYS).distinct())
    edges = skew_join(
        edges, active_tiles, _TILE_PARTITION_KEYS, ["source", "target"], "left_semi"
    ).withColumn("known", lit(float("inf")))
    edges = edges.unionByName(tile_seeds)
    tiles = repartition_for_tasks(
        edges, edges.count() / MAX_ELEMENTS_PER_SLICE, *_TILE_PARTITION_KEYS
    ).groupBy(*_TILE_PARTITION_KEYS)
    tiles = tiles.agg(
        collect_list(struct("source", "target", "length", "known")).alias("items")
    )
    relaxed = tiles.select(
        "piece",
        inline_outer(
            apply_arrow_kernel_sliced(
                graphs.relax, _DISTANCES_TYPE, "items", limit=max_distance
            )
        ),
    )
    by_node = relaxed.unionByName(
        distances.selectExpr("*", "distance AS before"), allowMissingColumns=True
    ).groupBy("node")
    min_distances = [F.min(name).alias(name) for name in ("distance", "before")]
    return materialize(by_node.agg(*min_distances, expr("max(piece) > 0 AS split")))


def shortest_hop_counts(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``seeds``, with its minimum number of ``hops``.

    ``memberships`` pairs nodes with a ``group``, and nodes in the same group are one hop apart. The breadth-first
    search alternates between nodes and groups, which avoids generating all pairs within a group. Visited groups are
    dropped, so only nodes in the current frontier can be revisited and only the frontiers need to be kept.
    """
    frontiers = [materialize(seeds.select("node", lit(0).alias("hops")).distinct())]
    memberships = memberships.select("node", "group")
    while not frontiers[-1].isEmpty():
        reached_groups = skew_join(
            memberships, frontiers[-1], ["node"], ["group"], "inner"
        ).selectExpr("group", "hops + 1 AS hops")
        member_hops = materialize(
            skew_join(memberships, reached_groups.distinct(), ["group"], ["node"])
        )
        reached_nodes = (
            member_hops.filter("hops IS NOT NULL").select("node", "hops").distinct()
        )
        frontiers.append(
            materialize(reached_nodes.join(frontiers[-1], "node", "left_anti"))
        )
        memberships = member_hops.filter("hops IS NULL").drop("hops")
    return functools.reduce(DataFrame.union, frontiers)
