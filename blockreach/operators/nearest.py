"""Exact k-nearest-neighbour search from sites to features, with no distance limit.

Sites are grouped into a hierarchical grid. From coarse to fine, each cell inherits its parent's candidate features
and prunes those whose minimum distance to the cell exceeds the maximum distance of k other features. A cell in a
town without amenities therefore keeps only the features on the near edge of the next town, never the whole town.

A cell's bounding box, in the columns prefixed ``c_``, encloses the bounding boxes of its sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    inline,
    struct,
    try_element_at,
    xxhash64,
)

from blockreach.functions.edges import box_distance_sql, farthest_corner_sql
from blockreach.functions.geometry import BOX_FIELDS
from blockreach.functions.sqltext import double
from blockreach.operators.contact import prepare_outlines
from blockreach.operators.grid import SALTED_JOIN_KEYS, flatten_box, join_cells
from blockreach.operators.layers import reproject, filter_usable_geometries
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import RESOLUTION_M, measure_pairs
from blockreach.session import materialize, spread

_FINEST_CELL_M = 200.0
_BRANCHING_FACTOR = 8
_CELL_COLUMNS = ["cell_x", "cell_y"]
_CHILD_CELL_COLUMNS = ["child_x", "child_y"]


def nearest(
    sites: DataFrame,
    key: str,
    features: DataFrame,
    feature_key: str,
    group_key: str,
    k: int,
) -> DataFrame:
    """Return the ``k`` nearest features per site and ``group_key`` value, with ``place`` and ``distance_m``.

    Ties are broken by the lowest feature key, which must be unique within each group.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    features = _initial_candidates(features, feature_key, group_key, k)
    sites, num_levels = _assign_grid_cells(
        materialize(
            flatten_box(prepare_outlines(sites.select(key, "geometry"), "a_"), "a_")
        )
    )
    finest_cells = materialize(
        sites.groupBy(*_CELL_COLUMNS).agg(*_bbox_aggregates("a_"))
    )

    candidates = features.drop("b_runs", "b_solid")
    for level in reversed(range(num_levels)):
        cells = finest_cells.groupBy(
            *[
                expr(f"cell_{axis} DIV {_BRANCHING_FACTOR**level} AS child_{axis}")
                for axis in "xy"
            ]
        )
        candidates = _prune_candidates(
            candidates.drop("bound"),
            cells.agg(*_bbox_aggregates("c_")),
            group_key,
            feature_key,
            k,
        )

    pairs = _build_candidate_pairs(
        sites, candidates, features, [group_key, feature_key]
    )
    distances = measure_pairs(
        pairs, [key, group_key, feature_key, *SALTED_JOIN_KEYS], "bound"
    ).drop(*SALTED_JOIN_KEYS)
    return top_n_per_group(
        distances, [key, group_key], [col("distance_m"), col(feature_key)], k
    )


def _build_candidate_pairs(
    sites: DataFrame, candidates: DataFrame, features: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each site to the outlines of its cell's candidates whose bounding boxes are within ``bound``.

    Adjacent cells share most candidates, so each outline is shuffled once per parent cell, with the children's bounds.
    """
    parent_id = expr(
        f"shiftleft(cell_x DIV {_BRANCHING_FACTOR}, 32) + cell_y DIV {_BRANCHING_FACTOR} AS _cell"
    )
    child_index = expr(
        f"int(cell_x % {_BRANCHING_FACTOR} * {_BRANCHING_FACTOR} + cell_y % {_BRANCHING_FACTOR}) AS _child"
    )
    bounds = expr("map_from_entries(collect_list(struct(_child, bound))) AS _bounds")
    parent_candidates = materialize(
        candidates.select(parent_id, child_index, *join_keys, "bound")
        .groupBy("_cell", *join_keys)
        .agg(bounds)
    )
    parent_candidates = skew_join(
        parent_candidates, features.drop(*_CELL_COLUMNS), join_keys, ["_cell"], "inner"
    )
    sites = sites.select("*", parent_id, child_index).drop(*_CELL_COLUMNS)
    pairs = join_cells(
        sites,
        sites.groupBy("_cell").count(),
        parent_candidates.withColumn("b_row", xxhash64(*join_keys)),
    )
    pairs = pairs.withColumn("bound", try_element_at("_bounds", "_child"))
    return pairs.filter(f"{box_distance_sql('a_', 'b_')} <= bound")


def _initial_candidates(
    features: DataFrame, feature_key: str, group_key: str, k: int
) -> DataFrame:
    """Return the outline and an anchor vertex for the k lowest-keyed features per group and geometry.

    These are the candidates of the grid's root cell.
    """
    top_features = top_n_per_group(
        filter_usable_geometries(reproject(features)),
        [group_key, "geometry"],
        [col(feature_key)],
        k,
    )
    anchor = [
        f"geometry.parts[0][0][{i}] AS anchor_{axis}" for i, axis in enumerate("xy")
    ]
    anchored = spread(top_features, feature_key).selectExpr(
        group_key, feature_key, "geometry", *anchor
    )
    return materialize(
        flatten_box(prepare_outlines(anchored, "b_"), "b_").selectExpr(
            "*", "0L AS cell_x", "0L AS cell_y"
        )
    )


def _assign_grid_cells(sites: DataFrame) -> tuple[DataFrame, int]:
    """Return the sites with their finest cell, indexed from the south-west, and the number of levels below the root."""
    extent = sites.selectExpr(
        "min(a_xmin)", "min(a_ymin)", "max(a_xmin)", "max(a_ymin)"
    ).first()
    west, south, east, north = (side or 0.0 for side in extent)
    num_levels = 1 + int(
        math.log(
            1 + max(east - west, north - south) / _FINEST_CELL_M, _BRANCHING_FACTOR
        )
    )
    offsets = (col("a_xmin") - west, col("a_ymin") - south)
    return (
        sites.withColumns(
            {
                name: floor(offset / _FINEST_CELL_M)
                for name, offset in zip(_CELL_COLUMNS, offsets)
            }
        ),
        num_levels,
    )


def _bbox_aggregates(prefix: str) -> list[Column]:
    return [expr(f"{side[1:]}({prefix}{side}) AS c_{side}") for side in BOX_FIELDS]


def _prune_candidates(
    candidates: DataFrame, cells: DataFrame, group_key: str, feature_key: str, k: int
) -> DataFrame:
    """Propagate candidates to the child cells, keeping those within each child's squared distance ``bound``.

    Features are hashed into buckets. The k smallest bucket minima belong to k distinct features, so they give an
    upper bound on the k-th distance using a plain aggregation instead of a sort.
    """
    num_buckets = 2 * k + 2
    max_distances = _join_child_cells(candidates, cells, [], feature_key).selectExpr(
        *_CHILD_CELL_COLUMNS,
        group_key,
        f"pmod(xxhash64({feature_key}), {num_buckets}) AS class",
        f"{farthest_corner_sql('c_', 'anchor_x', 'anchor_y')} AS reach",
    )
    bucket_minima = ", ".join(
        f"min(if(class = {bucket}, reach, double('inf')))"
        for bucket in range(num_buckets)
    )
    bound = expr(
        f"pow(sqrt(sort_array(array({bucket_minima}))[{k - 1}]) + {double(2 * RESOLUTION_M)}, 2) AS bound"
    )
    cell_bounds = materialize(
        max_distances.groupBy(*_CHILD_CELL_COLUMNS, group_key)
        .agg(bound)
        .join(cells, _CHILD_CELL_COLUMNS)
    )
    child_candidates = _join_child_cells(
        candidates, cell_bounds, [group_key], feature_key
    ).filter(f"{box_distance_sql('c_', 'b_')} <= bound")
    return materialize(
        child_candidates.drop(*[f"c_{side}" for side in BOX_FIELDS]).withColumnsRenamed(
            dict(zip(_CHILD_CELL_COLUMNS, _CELL_COLUMNS))
        )
    )


def _join_child_cells(
    candidates: DataFrame,
    cells: DataFrame,
    extra_join_keys: list[str],
    feature_key: str,
) -> DataFrame:
    """Pair each candidate with its cell's children. The children are joined as one array to avoid shuffling pairs."""
    parent_keys = [
        expr(f"child_{axis} DIV {_BRANCHING_FACTOR} AS cell_{axis}") for axis in "xy"
    ]
    child = struct(*[name for name in cells.columns if name not in extra_join_keys])
    children_by_parent = cells.groupBy(*parent_keys, *extra_join_keys).agg(
        collect_list(child).alias("children")
    )
    joined = skew_join(
        candidates,
        children_by_parent,
        [*_CELL_COLUMNS, *extra_join_keys],
        [feature_key],
        "inner",
        rows_per_piece=1_000,
    )
    return joined.select("*", inline("children")).drop(*_CELL_COLUMNS, "children")
