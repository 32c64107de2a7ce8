"""Block adjacency graph, used to compute connected zones and shortest walking distances.

Blocks whose first vertices share a small grid cell are mutually adjacent and form a *clique*, whose lowest node ID is
its *head*. In typical data nearly every block is a head. Only edges incident to heads are fully materialized, so the
stored edge count grows linearly rather than quadratically, even when many blocks share a location.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
)

from blockreach.functions import geometry as geo
from blockreach.functions.sqltext import struct
from blockreach.operators.graph import shortest_distances, summarise_components
from blockreach.operators.grid import join_by_bbox
from blockreach.operators.layers import (
    deduplicate_shapes,
    reproject,
    filter_usable_geometries,
)
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import RESOLUTION_M, pairs_within
from blockreach.session import fits_broadcast, materialize

# Blocks within this distance are considered adjacent across a street.
STREET_M = 40.0

# Cells span many blocks, so few geometries cross a cell boundary and get shuffled twice.
_CELL_M = 750.0
_ENDPOINTS = ("source", "target")
_HEAD_COLUMNS = ["source_head", "target_head"]
_EDGE_LENGTH_SQL = "hypot(source_x - target_x, source_y - target_y)"
_ORIGIN_GROUP_KEYS = ["head", "from_x", "from_y"]
_ORIGIN_DISTANCE_SQL = "hypot(x - from_x, y - from_y)"


@dataclass(frozen=True)
class BlockNetwork:
    """Graph of a layer's usable blocks, with one node per distinct shape. Nodes within ``gap`` are adjacent.

    ``nodes`` is a layer with ``node`` (the minimum key of the shape's rows), the ``head`` of its clique and its centre
    ``x``, ``y``. ``lower`` is the subset of non-head nodes.
    """

    key: str
    gap: float
    members: DataFrame
    nodes: DataFrame
    lower: DataFrame

    @classmethod
    def of(cls, blocks: DataFrame, key: str, gap: float) -> BlockNetwork:
        """Materialize the blocks and deduplicate shapes within cliques. Singleton blocks become nodes directly."""
        cell_size = 0.99 * max(gap, RESOLUTION_M / 2) / math.sqrt(2)
        cell = array(
            [floor(col("geometry.parts")[0][0][axis] / cell_size) for axis in (0, 1)]
        )
        members = materialize(
            filter_usable_geometries(reproject(blocks)).withColumns(
                {"shape": geo.geometry_fingerprint(), "cell": cell}
            )
        )
        cliques = members.groupBy("cell").agg(
            F.min(key).alias("head"), count("*").alias("count")
        )
        cliques = materialize(cliques.filter("count > 1"))
        with_heads = skew_join(
            members, cliques.drop("count"), ["cell"], [key], loads=cliques
        )
        if not fits_broadcast(cliques.drop("count")):
            with_heads = materialize(with_heads)
        singletons = with_heads.filter("head IS NULL").select(
            "shape", "geometry", *map(col(key).alias, ("head", "node"))
        )
        clique_nodes = (
            with_heads.filter("head IS NOT NULL")
            .groupBy("shape", "geometry", "head")
            .agg(F.min(key).alias("node"))
        )
        centre = {axis: geo.centre(axis) for axis in "xy"}
        members, singletons, clique_nodes = (
            layer.withColumns(centre)
            for layer in (members, singletons, materialize(clique_nodes))
        )
        return cls(
            key,
            gap,
            members,
            singletons.unionByName(clique_nodes),
            clique_nodes.filter("node != head"),
        )

    def summarise(self, *aggregates: Column) -> DataFrame:
        """Return one row per ``shape`` with its ``node``, its centre and the given aggregates."""
        node_columns = [
            F.min(self.key).alias("node"),
            *[F.min(axis).alias(axis) for axis in "xy"],
        ]
        return materialize(
            self.members.groupBy("shape").agg(*node_columns, *aggregates)
        )

    def head_links(self, destinations: DataFrame | None = None) -> DataFrame:
        """Return each edge incident to a head exactly once, with a head as its ``target``.

        The same join links nodes to optional ``destinations``. Those edges have a target centre and a null ``target``.
        """
        targets = as_endpoint(self.nodes.filter("node = head"), "target")
        if destinations is not None:
            destinations = reproject(destinations).select(
                *[geo.centre(axis).alias(f"target_{axis}") for axis in "xy"], "geometry"
            )
            targets = targets.unionByName(destinations, allowMissingColumns=True)
        pairs = pairs_within(
            as_endpoint(self.nodes, "source"),
            targets,
            self.gap,
            max(_CELL_M, 2 * self.gap),
        )
        return materialize(
            pairs.filter("source < target OR source != source_head OR target IS NULL")
        )

    def links(self) -> DataFrame:
        """Return edges that preserve connectivity: head edges, plus one per remaining pair of adjacent cliques.

        Non-head nodes of two cliques are compared only if their bounding boxes are close and no head edge links them.
        """
        edges, non_heads = self.head_links(), self.lower
        bboxes = non_heads.groupBy("head").agg(_bbox_aggregate())
        candidates = join_by_bbox(
            *(bboxes.withColumnRenamed("head", name) for name in _HEAD_COLUMNS),
            self.gap + RESOLUTION_M,
            "0",
        )
        linked_pairs = edges.select(
            least(*_HEAD_COLUMNS).alias(_HEAD_COLUMNS[0]),
            greatest(*_HEAD_COLUMNS).alias(_HEAD_COLUMNS[1]),
        ).distinct()
        candidates = candidates.filter("source_head < target_head").select(
            *_HEAD_COLUMNS
        )
        unlinked_pairs = materialize(
            candidates.join(linked_pairs, _HEAD_COLUMNS, "left_anti")
        )
        if unlinked_pairs.isEmpty():
            return edges
        join_sides = (
            skew_join(
                as_endpoint(non_heads, endpoint),
                unlinked_pairs.select(head_col).distinct(),
                [head_col],
                [endpoint],
                "left_semi",
            )
            for endpoint, head_col in zip(_ENDPOINTS, _HEAD_COLUMNS)
        )
        pairs = pairs_within(*join_sides, self.gap).filter("source_head < target_head")
        inter_clique_edges = (
            pairs.groupBy(*_HEAD_COLUMNS)
            .agg(F.min(F.struct(*edges.columns)).alias("link"))
            .select("link.*")
        )
        return edges.unionByName(materialize(inter_clique_edges))

    def per_row(self, by_shape: DataFrame) -> DataFrame:
        """Join a DataFrame with one row per ``shape`` back to the block rows."""
        return skew_join(
            self.members.select(self.key, "shape"), by_shape, ["shape"], [self.key]
        ).drop("shape")


def as_endpoint(nodes: DataFrame, name: str, *columns: str) -> DataFrame:
    """Select nodes as edge endpoints: ``node`` as ``<name>``, prefixed head, centre and ``columns``, and geometry."""
    prefixed = [
        f"{column} AS {name}_{column}" for column in ("head", "x", "y", *columns)
    ]
    return nodes.selectExpr(f"node AS {name}", *prefixed, "geometry")


def connected_zones(
    blocks: DataFrame, key: str, amount: str, gap: float = STREET_M
) -> DataFrame:
    """Return each usable block with its connected zone's ``zone_id`` (minimum key), ``zone_rows`` and ``zone_amount``."""
    aggregates = (
        count("*").alias("rows"),
        coalesce(F.sum(amount), lit(0)).alias("amount"),
    )
    network = BlockNetwork.of(blocks.select(key, amount, "geometry"), key, gap)
    zones = summarise_components(
        network.summarise(*aggregates).drop("x", "y"),
        network.links().withColumn("place", col("source_x")),
        F.min("node").alias("zone_id"),
        F.sum("rows").alias("zone_rows"),
        F.sum("amount").alias("zone_amount"),
    )
    return network.per_row(zones.select("shape", "zone_id", "zone_rows", "zone_amount"))


def walking_distances(
    blocks: DataFrame, key: str, points: DataFrame, limit: float, gap: float = STREET_M
) -> DataFrame:
    """Return each usable block with ``walk_m``: the shortest-path distance to any point, or null beyond ``limit``.

    A path connects the centres of adjacent blocks and ends at a point within ``gap`` of the last block.
    Distances are first computed over the head edges. The remaining edges are not materialized. They are relaxed from
    the nodes updated in the previous iteration, until no distance improves.
    """
    network = BlockNetwork.of(blocks.select(key, "geometry"), key, gap)
    edges = network.head_links(deduplicate_shapes(points, count("*")))
    non_heads = network.lower
    edges, destination_edges = edges.filter("target IS NOT NULL"), edges.filter(
        "target IS NULL"
    )
    directions = (_ENDPOINTS, _ENDPOINTS[::-1])
    edge_structs_sql = ", ".join(
        f"struct({src} AS source, {dst} AS target, {src}_x AS x, {src}_y AS y)"
        for src, dst in directions
    )
    directed_edges = edges.selectExpr(
        f"{_EDGE_LENGTH_SQL} AS length", f"inline(array({edge_structs_sql}))"
    )
    seeds = _min_distance_per_node(
        destination_edges.selectExpr("source", _EDGE_LENGTH_SQL, "target_x", "target_y")
    )
    distances = updated = shortest_distances(directed_edges, seeds, limit)
    while not (frontier := materialize(non_heads.join(updated, "node"))).isEmpty():
        seeds = _relax_edges(
            _with_origins(frontier, directed_edges, distances, seeds),
            non_heads.join(distances, "node", "left"),
            gap,
            limit,
        )
        if seeds.isEmpty():
            break
        propagated = shortest_distances(directed_edges, seeds, limit).join(
            distances.toDF("node", "before"), "node", "left"
        )
        updated = materialize(
            propagated.filter("before IS NULL OR distance < before").drop("before")
        )
        distances = materialize(
            distances.join(updated, "node", "left_anti").union(updated)
        )
    return network.per_row(
        network.nodes.join(distances, "node").select(
            "shape", col("distance").alias("walk_m")
        )
    )


def _min_distance_per_node(candidates: DataFrame) -> DataFrame:
    """Return the minimum-distance row per ``node``, given rows of (node, distance, predecessor x, predecessor y)."""
    by_node = candidates.toDF("node", "distance", "from_x", "from_y").groupBy("node")
    return materialize(
        by_node.agg(expr("min(struct(distance, from_x, from_y)) AS way")).select(
            "node", "way.*"
        )
    )


def _with_origins(
    nodes: DataFrame, steps: DataFrame, distances: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Add each node's predecessor position as ``from_x`` and ``from_y``, from the edges in ``steps`` or latest seeds."""
    incoming = skew_join(
        steps, nodes.selectExpr("node AS target"), ["target"], ["source"], "left_semi"
    )
    incoming = skew_join(
        incoming,
        distances.withColumnRenamed("node", "source"),
        ["source"],
        ["target"],
        "inner",
    )
    origins = _min_distance_per_node(
        incoming.selectExpr("target", "distance + length", "x", "y").union(seeds)
    )
    return nodes.join(origins.drop("distance"), "node")


def _relax_edges(
    sources: DataFrame, targets: DataFrame, gap: float, limit: float
) -> DataFrame:
    """Return the best distance and predecessor position for each target improved by an edge from a source.

    Sources are grouped by clique and origin (predecessor position). The straight line from the origin gives a lower
    bound on any path through the group, so one check prunes a target for all members and avoids a quadratic self-join.
    """

    def improves_distance(distance_sql: str) -> Column:
        return coalesce(
            expr(distance_sql) < col("target_distance") - RESOLUTION_M,
            expr(distance_sql) <= limit,
        )

    origin_groups = sources.groupBy(*_ORIGIN_GROUP_KEYS).agg(
        expr(f"min(distance - {_ORIGIN_DISTANCE_SQL}) AS base"), _bbox_aggregate()
    )
    target_bboxes = targets.selectExpr(
        "node", "x", "y", "distance AS target_distance", "geometry.bbox"
    )
    bbox_matches = join_by_bbox(target_bboxes, origin_groups, gap + RESOLUTION_M, "0")
    candidates = materialize(
        bbox_matches.filter(improves_distance(f"base + {_ORIGIN_DISTANCE_SQL}")).select(
            *_ORIGIN_GROUP_KEYS, "node"
        )
    )
    sources = skew_join(
        sources,
        candidates.select(*_ORIGIN_GROUP_KEYS).distinct(),
        _ORIGIN_GROUP_KEYS,
        ["node"],
        "left_semi",
    )
    targets = targets.join(candidates, "node", "left_semi")

    pairs = pairs_within(
        as_endpoint(sources, "source", "distance"),
        as_endpoint(targets, "target", "distance"),
        gap,
    )
    path_length_sql = f"source_distance + {_EDGE_LENGTH_SQL}"
    return _min_distance_per_node(
        pairs.filter(improves_distance(path_length_sql)).selectExpr(
            "target", path_length_sql, "source_x", "source_y"
        )
    )


def _bbox_aggregate() -> Column:
    """Return an aggregate expression for the ``bbox`` enclosing all geometries in a group."""
    return expr(
        struct(
            **{field: f"{field[1:]}(geometry.bbox.{field})" for field in geo.BOX_FIELDS}
        )
    ).alias("bbox")
