"""Stop network planning: catchment analysis, stop clustering, route reachability and site selection."""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, lit, shiftleft, when

from blockreach.functions import geometry as geo
from blockreach.operators.graph import shortest_hop_counts, summarise_components
from blockreach.operators.layers import (
    centres,
    deduplicate_features,
    deduplicate_shapes,
)
from blockreach.operators.point_sums import sum_near_points
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import distance_join, pairs_within, sum_within
from blockreach.session import materialize, spread

_ROUTE_CELL_M = 1_000.0


def distinct_stop_locations(stops: DataFrame) -> DataFrame:
    """Return a layer of distinct usable locations with ``lon``, ``lat``, ``spot`` (the lowest stop id) and a ``stops`` count."""
    unique_stops = deduplicate_features(stops, "stop_id", "lon", "lat")
    locations = deduplicate_shapes(
        unique_stops,
        F.min("stop_id").alias("spot"),
        count("*").alias("stops"),
        by=("lon", "lat"),
    )
    return materialize(spread(locations, "spot"))


def expand_to_stops(stops: DataFrame, locations: DataFrame, how: str) -> DataFrame:
    """Join the columns added to ``distinct_stop_locations`` back to each distinct stop id."""
    unique_stops = stops.select("stop_id", "lon", "lat").distinct()
    return skew_join(
        unique_stops,
        locations.drop("spot", "stops", "geometry"),
        ["lon", "lat"],
        ["stop_id"],
        how,
    ).drop("lon", "lat")


def catchment_loads(
    stops: DataFrame, blocks: DataFrame, key: str, distance: float
) -> DataFrame:
    """Return the block rows and dwellings each stop serves, in total and exclusively, and its equal share of those dwellings.

    One join counts the stops per block and a second aggregates blocks by stop, so no pairs are materialized.
    """
    locations = distinct_stop_locations(stops)
    dwellings = blocks.selectExpr(
        key, "coalesce(dwellings, 0) AS dwellings", "geometry"
    )
    stop_counts = sum_within(
        dwellings.drop("dwellings"),
        locations.select("stops", "geometry"),
        distance,
        [key],
        ["stops"],
    )
    metrics = {
        "block_rows": "1",
        "dwellings": "dwellings",
        "shared_dwellings": "dwellings / stops",
        "sole_block_rows": "if(stops = 1, 1, 0)",
        "sole_dwellings": "if(stops = 1, dwellings, 0)",
    }
    served = dwellings.join(stop_counts, key).selectExpr(
        key, "geometry", *[f"{expr} AS {name}" for name, expr in metrics.items()]
    )
    loads = sum_within(
        served, locations.select("spot", "geometry"), distance, ["spot"], list(metrics)
    )
    return expand_to_stops(stops, locations.join(loads, "spot"), "left").fillna(0)


def floating_catchment_access(
    blocks: DataFrame, key: str, stops: DataFrame, distance: float
) -> DataFrame:
    """Return ``weighted_stops`` and ``stops_per_1000`` competing dwellings for each block with a stop within ``distance``.

    Uses the two-step floating catchment area method (Luo and Wang, 2003), with a weight that decays from 1 at the
    block to 0.5 at ``distance``. Each step is a join that aggregates its pairs map-side, so no pairs are materialized
    or shuffled by stop.
    """
    dwellings = blocks.selectExpr(key, "greatest(dwellings, 0) AS homes", "geometry")
    locations = distinct_stop_locations(stops)

    def join_with_weights(stop_layer: DataFrame, *columns: str) -> DataFrame:
        pairs = distance_join(
            dwellings, stop_layer.select(*columns, "geometry"), distance
        )
        return pairs.withColumn("weight", 1 - col("distance_m") / (2 * distance))

    demand = materialize(
        join_with_weights(locations, "spot")
        .groupBy("spot")
        .agg(F.expr("sum(weight * homes) AS demand"))
    )
    locations_with_demand = skew_join(
        locations, demand, ["spot"], ["lon", "lat"], "inner"
    )
    access_aggregates = (
        F.expr("sum(weight * stops) AS weighted_stops"),
        F.expr(
            "1000 * coalesce(sum(try_divide(weight * stops, demand)), 0D) AS stops_per_1000"
        ),
    )
    return (
        join_with_weights(locations_with_demand, "stops", "demand")
        .groupBy(key)
        .agg(*access_aggregates)
    )


def find_hubs(stops: DataFrame, radius: float, min_stops: int) -> DataFrame:
    """Cluster stops with DBSCAN, returning ``neighbours``, ``stop_role`` and ``hub_id`` (the hub's lowest core stop id).

    Core stops in one small grid cell are all neighbours of each other, so the graph links cells rather than stops.
    """
    locations = (
        distinct_stop_locations(stops)
        .withColumns({axis: geo.centre(axis) for axis in "xy"})
        .drop("geometry")
    )
    weighted = locations.selectExpr("x", "y", "stops AS neighbours")
    neighbour_counts = sum_near_points(
        locations.select("spot", "x", "y"), weighted, radius, ["spot"], ["neighbours"]
    )
    cell_x, cell_y = (
        floor(col(axis) / (0.99 * radius / math.sqrt(2))) for axis in "xy"
    )
    node_cols = {
        "core": col("neighbours") >= min_stops,
        "node": shiftleft(cell_x, 32) + cell_y,
        "place": cell_x * 1.0,
    }
    locations = materialize(
        locations.join(neighbour_counts, "spot").withColumns(node_cols)
    )
    core_points = locations.filter("core")

    # Core points are identified by their grid cell, and all other points by their own id.
    sources = locations.selectExpr(
        "core", "if(core, node, spot) AS source", "place", "x", "y"
    )
    targets = core_points.selectExpr("node AS target", "1L AS pairs", "x", "y")
    edges = materialize(
        sum_near_points(
            sources, targets, radius, ["core", "source", "place", "target"], ["pairs"]
        )
    )
    cells = core_points.groupBy("node").agg(F.min("spot").alias("lowest"))
    hubs = summarise_components(
        cells, edges.filter("core"), F.min("lowest").alias("hub_id")
    )

    border_points = edges.filter("NOT core").selectExpr(
        "source AS spot", "target AS node"
    )
    memberships = skew_join(
        border_points.unionByName(core_points.select("spot", "node")),
        hubs,
        ["node"],
        ["spot"],
    )
    clustered = locations.join(
        memberships.groupBy("spot").agg(F.min("hub_id").alias("hub_id")), "spot", "left"
    )
    role = (
        when(col("core"), "core")
        .when(isnotnull("hub_id"), "border")
        .otherwise("single")
    )
    return expand_to_stops(
        stops,
        clustered.select("lon", "lat", "neighbours", role.alias("stop_role"), "hub_id"),
        "inner",
    )


def min_rides_to_goals(
    stops: DataFrame,
    routes: DataFrame,
    destinations: DataFrame,
    boarding: float,
    arrival: float,
) -> DataFrame:
    """Per usable stop, count the ``routes`` within ``boarding`` and the fewest ``rides`` to within ``arrival`` of a destination."""
    locations = distinct_stop_locations(stops).withColumnRenamed("spot", "node")
    points = locations.select("node", "geometry")
    lines = deduplicate_features(routes, "route_id")
    lines = deduplicate_shapes(
        lines, F.min("route_id").alias("group"), count("*").alias("routes")
    )
    stop_routes = materialize(
        pairs_within(points, lines, boarding, cell=max(_ROUTE_CELL_M, 2 * boarding))
    )
    target_nodes = sum_within(
        points,
        deduplicate_shapes(destinations, count("*").alias("found")),
        arrival,
        ["node"],
        ["found"],
    )
    result = locations.join(
        stop_routes.groupBy("node").agg(F.sum("routes").alias("routes")), "node", "left"
    )
    result = result.join(shortest_hop_counts(stop_routes, target_nodes), "node", "left")
    return expand_to_stops(
        stops,
        result.selectExpr(
            "lon", "lat", "coalesce(routes, 0) AS routes", "hops AS rides"
        ),
        "inner",
    )


def choose_sites(
    unserved: DataFrame, key: str, by: str, distance: float, picks: int
) -> DataFrame:
    """Select up to ``picks`` block centres per group, each covering the most remaining unserved dwellings in its group.

    Uses the greedy maximum coverage algorithm, breaking ties by the lowest key. All groups are processed in parallel.
    Gains are summed once and then decremented for the blocks that each selected site serves, so no pairs are materialized.
    """
    if picks < 1:
        raise ValueError(f"pick at least one site, not {picks}")
    aggregates = (
        F.min(key).alias("block"),
        count("*").alias("rows"),
        F.expr("sum(greatest(dwellings, 0)) AS homes"),
    )
    shapes = materialize(
        spread(deduplicate_shapes(unserved, *aggregates, by=(by,)), "block")
    )
    sites = deduplicate_shapes(
        centres(shapes), F.min("block").alias("site"), by=(by,)
    ).withColumnRenamed(by, "site_group")
    sites, is_same_group = materialize(spread(sites, "site")), col(by).eqNullSafe(
        col("site_group")
    )

    def compute_gain_deltas(blocks: DataFrame, sign: int) -> DataFrame:
        dwellings = blocks.select(by, "homes", "geometry")
        sums = sum_within(
            sites, dwellings, distance, ["site_group", "site", by], ["homes"]
        )
        return sums.filter(is_same_group).select(
            "site_group", "site", (sign * col("homes")).alias("gain")
        )

    gain_deltas = compute_gain_deltas(shapes, 1)
    selections = []
    for pick_no in range(1, picks + 1):
        gains = materialize(
            gain_deltas.groupBy("site_group", "site")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain > 0")
        )
        if selections and gains.isEmpty():
            break
        best_sites = gains.groupBy("site_group").agg(
            F.expr("min_by(site, (-gain, site)) AS site")
        )
        covered = pairs_within(
            shapes.select(by, "block", "geometry"),
            sites.join(best_sites, "site", "left_semi"),
            distance,
        )
        served = materialize(
            shapes.join(covered.filter(is_same_group).select("block", "site"), "block")
        )
        selections.append(
            served.select(
                by,
                lit(pick_no).alias("pick_no"),
                col("site").alias(key),
                "homes",
                "rows",
            )
        )
        if pick_no < picks:
            shapes = shapes.join(served, "block", "left_anti")
            gain_deltas = gains.unionByName(compute_gain_deltas(served, -1))
    gain_totals = (
        F.sum("homes").alias("gained_dwellings"),
        F.sum("rows").alias("gained_rows"),
    )
    return (
        functools.reduce(DataFrame.union, selections)
        .groupBy(by, "pick_no", key)
        .agg(*gain_totals)
    )
