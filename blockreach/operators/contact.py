"""Exact distance test for candidate geometry pairs, evaluated on rows of edge pairs.

The distance between two geometries is their minimum edge distance, unless one contains the other. Containment uses ray
casting: a part's first vertex is inside a polygon if a ray cast due east from it crosses an odd number of its edges.

Each pair is exploded in three steps: into run pairs, the right run's edges, and the left run's edges. Each step drops
rows that are neither in range nor on a ray, and a hash aggregate reduces the rest. Whole-stage codegen fuses the
candidate join, the explodes and the partial aggregate into one loop, so edge rows are never materialized or
shuffled. Higher-order array functions could express the same logic, but are interpreted and several times slower.

The left geometry's columns have the prefix ``a_`` and the right geometry's ``b_``. Distances are squared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from blockreach.functions import edges
from blockreach.functions.chains import edge_runs
from blockreach.functions.sqltext import square
from blockreach.operators.layers import reproject, filter_usable_geometries

# Squared distance of a pair, computed from the output columns of ``distance_aggregates``.
SQUARED_DISTANCE = "if(_inside != 0, 0D, _apart)"
RUN_BYTES = "aggregate(b_runs, 0L, (bytes, run) -> bytes + 104 + 16 * size(run.xs))"

# A run casts a ray if it starts a part and the other geometry is a polygon whose bounding box could contain it.
_LEFT_CASTS_RAY = "_boxes_meet AND b_solid AND a_run.opens > 0"
_RIGHT_CASTS_RAY = "_boxes_meet AND a_solid AND b_run.opens > 0"


def prepare_outlines(layer: DataFrame, prefix: str) -> DataFrame:
    """Convert usable geometries to the distance test's inputs: ``bbox``, ``<prefix>runs`` and ``<prefix>solid``."""
    outline_cols = {
        "bbox": col("geometry.bbox"),
        f"{prefix}runs": edge_runs(),
        f"{prefix}solid": expr("geometry.kind = 'polygon'"),
    }
    return (
        filter_usable_geometries(reproject(layer))
        .withColumns(outline_cols)
        .drop("geometry")
    )


def explode_edges(df: DataFrame, prefix: str, skip: str = "false") -> DataFrame:
    """Explode ``<prefix>run`` into edges, numbered from 1 in ``<prefix>edge``. A null or skipped run yields one row."""
    run_col = f"{prefix}run"
    index_col = f"{prefix}edge"
    endpoints = df.selectExpr(
        "*",
        f"posexplode_outer(if({skip}, NULL, {run_col}.xs)) AS ({index_col}, {prefix}x2)",
    )
    return endpoints.filter(f"NOT {index_col} <=> 0").selectExpr(
        "*",
        f"get({run_col}.ys, {index_col}) AS {prefix}y2",
        f"get({run_col}.xs, {index_col} - 1) AS {prefix}x1",
        f"get({run_col}.ys, {index_col} - 1) AS {prefix}y1",
    )


def explode_edge_pairs(
    pairs: DataFrame,
    settled: str = "false",
    certain: str = "false",
    enough: str = "-1D",
) -> DataFrame:
    """Explode candidates into the edge pairs that are within the ``_bound`` column's distance or affect containment.

    The options are SQL expressions on the pair that skip work when the exact distance is not needed. A ``settled`` pair
    yields one row with a null distance. A ``certain`` pair keeps a row even if nothing is within the bound. Runs are
    not exploded further once the squared distance between two of their vertices is at most ``enough``.
    """
    return _explode_left_edges(
        _explode_right_edges(_explode_run_pairs(pairs, settled, certain), enough),
        enough,
    )


def distance_aggregates() -> list[Column]:
    """Return the per-pair aggregates: ``_apart`` (minimum edge distance) and ``_inside`` (containment).

    Each ray crossing XORs the hash of the part that cast the ray into ``_inside``. The result is 0 unless some part
    has an odd number of crossings and therefore lies inside the other geometry.
    """
    return [expr("min(_apart) AS _apart"), expr("bit_xor(_flip) AS _inside")]


def _explode_run_pairs(pairs: DataFrame, settled: str, certain: str) -> DataFrame:
    """Explode into the relevant run pairs, adding ``_sampled``: the minimum distance over a few of their vertices."""
    pairs = pairs.selectExpr(
        "*", f"{edges.boxes_intersect_sql('a_', 'b_')} AS _boxes_meet"
    )
    for prefix in ("b_", "a_"):
        pairs = pairs.selectExpr(
            "*", f"explode_outer(if({settled}, NULL, {prefix}runs)) AS {prefix}run"
        )
    must_keep = f"a_run IS NULL OR {certain} AND a_run.opens = 1 AND b_run.opens = 1"
    within_bound = f"{edges.box_distance_sql('a_run.', 'b_run.')} <= _bound"
    on_ray = f"({_LEFT_CASTS_RAY} OR {_RIGHT_CASTS_RAY}) AND a_run.ymin <= b_run.ymax AND b_run.ymin <= a_run.ymax"
    runs = _filter_without_pushdown(pairs, f"{must_keep} OR {within_bound} OR {on_ray}")

    sample_indices = (1, "size(b_run.xs) >> 1", -1)
    samples = (
        _distance_to_left_run_sql(*(f"element_at(b_run.{axis}s, {i})" for axis in "xy"))
        for i in sample_indices
    )
    return runs.selectExpr(
        "*", f"{must_keep} AS _run_stays", f"least({', '.join(samples)}) AS _sampled"
    )


def _explode_right_edges(runs: DataFrame, enough: str) -> DataFrame:
    """Explode right edges that are near the left run, cross its ray or cast one. ``_known`` is the best distance so far."""
    right_edges = explode_edges(runs, "b_", skip=f"_sampled <= {enough}").selectExpr(
        "*",
        "b_edge IS NULL OR _run_stays AND b_edge = 1 AS _edge_stays",
        f"{edges.box_edge_distance_sql('a_run.', 'b_')} <= _bound AS _close",
        f"{_RIGHT_CASTS_RAY} AND b_edge = 1 AS _casts",
        f"{_ray_crossing_hash_sql(_LEFT_CASTS_RAY, 'a_run.xs[0]', 'a_run.ys[0]', 'b_', 'a_run.opens')} AS _left_flip",
        f"least(_sampled, {_distance_to_left_run_sql('b_x1', 'b_y1')}) AS _known",
    )
    return _filter_without_pushdown(
        right_edges, "_edge_stays OR _close OR _casts OR _left_flip != 0"
    )


def _explode_left_edges(right_edges: DataFrame, enough: str) -> DataFrame:
    """Explode left edges and compute their distance to the right edge. The first one also carries earlier results."""
    is_first = "coalesce(a_edge, 1) = 1"
    exploded = explode_edges(
        right_edges, "a_", skip=f"_known <= {enough} OR NOT (_close OR _casts)"
    )
    candidates = exploded.filter(
        f"{is_first} OR _close OR (a_y1 > b_y1) != (a_y2 > b_y1)"
    )

    distances = [
        edges.point_edge_distance_sql(f"{p}x1", f"{p}y1", q)
        for p, q in (("a_", "b_"), ("b_", "a_"))
    ]
    distances.append(
        f"if(_boxes_meet AND {edges.edges_cross_sql('a_', 'b_')}, 0D, NULL)"
    )
    # The pieces of a split line are aggregated together, so each needs its own hash in the XOR.
    right_crossing_hash = _ray_crossing_hash_sql(
        "_casts", "b_x1", "b_y1", "a_", "-b_run.opens, b_row"
    )
    with_distances = candidates.selectExpr(
        "*",
        f"least(_known, {', '.join(distances)}) AS _apart",
        f"if({is_first}, _left_flip, 0L) ^ {right_crossing_hash} AS _flip",
    )
    improves_min = f"_apart <= _bound AND ({is_first} OR _apart < _known)"
    return _filter_without_pushdown(
        with_distances, f"_edge_stays AND {is_first} OR {improves_min} OR _flip != 0"
    )


def _distance_to_left_run_sql(x: str, y: str) -> str:
    """Build SQL for the squared distance from a point to the first vertex of the left run."""
    return f"{square(f'{x} - a_run.xs[0]')} + {square(f'{y} - a_run.ys[0]')}"


def _ray_crossing_hash_sql(
    casts_ray: str, x: str, y: str, edge_prefix: str, part_id: str
) -> str:
    """Build SQL that returns the hash of ``part_id`` if the ray from (``x``, ``y``) crosses the edge, else 0."""
    return f"if({casts_ray} AND {edges.ray_crosses_sql(x, y, edge_prefix)}, xxhash64({part_id}), 0L)"


def _filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows while preventing predicate pushdown.

    A plain filter would be pushed down with its expressions inlined, and grow too large for the JVM to compile.
    """
    return df.withColumn("_gate", expr(f"explode(if({condition}, array(true), NULL))"))
