"""Divide towns into connected regions with similar scores and comparable size."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    struct,
)

from blockreach.functions.batches import (
    MAX_ELEMENTS_PER_SLICE,
    apply_arrow_kernel_sliced,
)
from blockreach.kernels import regions as kernel
from blockreach.operators.graph import summarise_components
from blockreach.operators.neighbourhoods import STREET_M, BlockNetwork
from blockreach.operators.ordering import running_sum
from blockreach.operators.skew import ROWS_PER_PIECE
from blockreach.session import repartition_for_tasks, materialize

# Build small areas in small tiles first, then full regions in large tiles, to avoid tile boundary artefacts.
_SMALL_TILE_M = 4_000.0
_SMALL_SHARE = 0.2
_LARGE_TILE_M = 25_000.0
# Each pass offsets the tiles by this fraction of their size (the golden section), so boundaries do not repeat.
_TILE_SHIFT = 0.382
_SCORES = ("first", "second")
_MERGES_TYPE = "array<struct<region: bigint, into: bigint>>"


class _RegionState(NamedTuple):
    """The current ``areas``, the ``links`` between them, and the shape-to-area mapping in ``nodes``."""

    areas: DataFrame
    links: DataFrame
    nodes: DataFrame


def build_access_regions(
    blocks: DataFrame,
    key: str,
    size_col: str,
    score_cols: Sequence[str],
    target_size: float,
    max_gap: float = STREET_M,
    areas_per_task: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Assign each usable block a ``town_id`` and ``region_id``, the lowest keys in its town and region.

    A town is a connected component of blocks. A region is a connected part of a town with similar values in the two
    ``score_cols`` and a ``size_col`` total near ``target_size``. Adjacent areas are merged within tiles. Each pass
    shifts the tiles and contracts the graph, until no merges remain.
    """
    # Give empty blocks a small weight, so that a group of them still has a defined mean and bounded growth.
    weight = (F.sum(greatest(col(size_col), lit(0))) + 1.0).alias("size")
    means = [
        avg(score).alias(name) for score, name in zip(score_cols, _SCORES, strict=True)
    ]
    network = BlockNetwork.of(
        blocks.select(key, size_col, *score_cols, "geometry"), key, max_gap
    )
    shapes = network.summarise(weight, *means)
    links = network.links().selectExpr("source AS a_region", "target AS b_region")
    areas = _impute_scores(
        shapes.selectExpr("node AS region", "x", "y", "size", *_SCORES), links
    )
    state = _RegionState(areas, links, shapes.selectExpr("shape", "node AS region"))

    state = _apply_merges(
        state,
        _merge_in_tiles(
            state, _SMALL_TILE_M, 0, _SMALL_SHARE * target_size, areas_per_task
        ),
    )
    for iteration in itertools.count(1):
        merges = _merge_in_tiles(
            state, _LARGE_TILE_M, iteration, target_size, areas_per_task
        )
        if iteration > 1 and merges.isEmpty():
            break
        state = _apply_merges(state, merges)
    areas, links, nodes = _apply_merges(
        state,
        materialize(_merge_small_regions(state.areas, state.links, target_size / 2)),
    )

    edges = links.selectExpr(
        "a_region AS region", "a_region AS source", "b_region AS target"
    ).join(areas, "region")
    towns = summarise_components(
        areas.selectExpr("region AS node"),
        edges.withColumn("place", col("x")),
        F.min("node").alias("town_id"),
    )
    regions = nodes.join(towns.withColumnRenamed("node", "region"), "region")
    return network.per_row(
        regions.selectExpr("shape", "town_id", "region AS region_id")
    )


def _impute_scores(areas: DataFrame, links: DataFrame) -> DataFrame:
    """Fill missing scores with the mean of the neighbouring areas, falling back to the global mean."""
    means = [avg(f"beside.{name}").alias(f"near_{name}") for name in _SCORES]
    neighbour_means = _neighbours(areas, links).groupBy("region").agg(*means)
    global_means = areas.agg(
        struct(*[avg(name).alias(name) for name in _SCORES])
    ).scalar()
    imputed_cols = {
        name: expr(f"round(coalesce({name}, near_{name}, overall.{name}, 0D), 6)")
        for name in _SCORES
    }
    joined = areas.join(neighbour_means, "region", "left").withColumn(
        "overall", global_means
    )
    return materialize(joined.withColumns(imputed_cols).select(*areas.columns))


def _apply_merges(state: _RegionState, merges: DataFrame) -> _RegionState:
    """Return the state after merging each ``region`` in ``merges`` with its ``into`` target."""
    weighted_means = [
        expr(f"round(sum({name} * size) / sum(size), 6) AS {name}")
        for name in ("x", "y", *_SCORES)
    ]
    areas = (
        _moved(state.areas, merges, "region")
        .groupBy("region")
        .agg(*weighted_means, F.sum("size").alias("size"))
    )
    links = _moved(_moved(state.links, merges, "a_region"), merges, "b_region").filter(
        "a_region != b_region"
    )
    links = links.selectExpr(
        "least(a_region, b_region) AS a_region",
        "greatest(a_region, b_region) AS b_region",
    )
    return _RegionState(
        materialize(areas),
        materialize(links.distinct()),
        _moved(state.nodes, merges, "region"),
    )


def _merge_in_tiles(
    state: _RegionState,
    tile_size: float,
    iteration: int,
    target_size: float,
    areas_per_task: int,
) -> DataFrame:
    """Return the ``region`` to ``into`` merges within each tile, deferring cross-boundary links to a later iteration.

    A dense tile is split into strips with equal numbers of areas. The split axis alternates between iterations.
    """
    tile_key = struct(
        *[
            floor(col(axis) / tile_size + iteration * _TILE_SHIFT).alias(axis)
            for axis in "xy"
        ]
    )
    tiled, links = (
        state.areas.withColumns({"tile": tile_key, "piece": lit(1)}),
        state.links,
    )
    if (
        not tiled.groupBy("tile")
        .count()
        .filter(col("count") > areas_per_task)
        .isEmpty()
    ):
        ranked = running_sum(
            tiled, "piece", [*("xy", "yx")[iteration % 2], "region"], ["tile"]
        )
        tiled = materialize(
            ranked.withColumn("piece", expr(f"before DIV {areas_per_task}")).select(
                *tiled.columns
            )
        )
    for side in "ab":
        links = links.join(
            tiled.toDF(*[f"{side}_{name}" for name in tiled.columns]), f"{side}_region"
        )
    link = struct(*[f"{side}_{name}" for side in "ab" for name in kernel.AREA_FIELDS])
    local_links = links.filter("a_tile = b_tile AND a_piece = b_piece")
    local_links = repartition_for_tasks(
        local_links, state.links.count() / MAX_ELEMENTS_PER_SLICE, "a_tile", "a_piece"
    )
    batches = local_links.groupBy("a_tile", "a_piece").agg(
        collect_list(link).alias("links")
    )
    return materialize(
        batches.select(
            inline(
                apply_arrow_kernel_sliced(
                    kernel.merge_areas, _MERGES_TYPE, "links", target=target_size
                )
            )
        )
    )


def _merge_small_regions(
    areas: DataFrame, links: DataFrame, min_size: float
) -> DataFrame:
    """Return merges of each undersized region with its most similar neighbour of at least ``min_size``, in any tile."""
    candidates = areas.filter(col("size") < min_size).join(
        _neighbours(areas, links), "region"
    )
    dissimilarity = sum((col(name) - col("beside")[name]) ** 2 for name in _SCORES)
    best_neighbour = min_by(
        "beside.region", struct(F.round(dissimilarity), "beside.size", "beside.region")
    ).alias("host")
    assignments = (
        candidates.filter(col("beside.size") >= min_size)
        .groupBy("region")
        .agg(best_neighbour)
    )
    members = assignments.select(
        explode(array("region", "host")).alias("region"), "host"
    ).distinct()
    return members.select(
        "region", F.min("region").over(Window.partitionBy("host")).alias("into")
    )


def _neighbours(areas: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per ``region`` and adjacent area, with that area's columns in the ``beside`` struct."""
    bidirectional_sql = "array(struct(a_region AS region, b_region AS other), struct(b_region AS region, a_region AS other))"
    neighbours = areas.selectExpr("region AS other", "struct(*) AS beside")
    return links.selectExpr(f"inline({bidirectional_sql})").join(neighbours, "other")


def _moved(df: DataFrame, merges: DataFrame, region_col: str) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("region", region_col), region_col, "left")
    return joined.withColumn(region_col, coalesce("into", region_col)).drop("into")
