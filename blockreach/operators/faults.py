"""Geometry validation for polygon layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, isnotnull, lit

from blockreach.functions import edges
from blockreach.functions.chains import edge_runs
from blockreach.functions.geometry import is_closed_sql, same_vertex_sql
from blockreach.operators.contact import explode_edges
from blockreach.operators.layers import attribute_columns, filter_usable_geometries


def find_faults(layer: DataFrame) -> DataFrame:
    """Return one row per polygon and ``fault``, with the layer's attributes, which must uniquely identify its rows.

    A geometry can be ``missing``, ``empty`` or otherwise ``unusable``. A usable one may have an ``open_ring``, a
    ``short_ring`` (fewer than three distinct vertices), a ``doubled_vertex`` or a ``crossing`` (self-intersection).
    Coordinates are compared as stored, without reprojection.
    """
    keys = attribute_columns(layer)
    ring_faults = layer.select(*keys, explode(_ring_faults()).alias("fault")).filter(
        isnotnull("fault")
    )
    return ring_faults.unionByName(
        _find_self_intersections(layer, keys).withColumn("fault", lit("crossing"))
    )


def _ring_faults() -> Column:
    """Return an array of the faults detectable in a single pass over the rings, with nulls for checks that pass."""
    repeats_previous = f"i > 0 AND {same_vertex_sql('v', 'ring[greatest(i - 1, 0)]')}"
    distinct_vertex_count = (
        "size(array_distinct(transform(ring, v -> array(v[0] + 0D, v[1] + 0D))))"
    )
    # Skip the distinct count, which is expensive on long rings, when the first three vertices already differ.
    has_leading_duplicate = " OR ".join(
        same_vertex_sql(f"ring[{a}]", f"ring[{b}]") for a, b in ((0, 1), (0, 2), (1, 2))
    )
    checks = {
        "open_ring": f"NOT {is_closed_sql('ring')}",
        "short_ring": f"size(ring) < 3 OR ({has_leading_duplicate}) AND {distinct_vertex_count} < 3",
        "doubled_vertex": f"array_contains(transform(ring, (v, i) -> {repeats_previous}), true)",
    }
    faults_sql = ", ".join(
        f"if(exists(geometry.parts, ring -> {check}), '{fault}', NULL)"
        for fault, check in checks.items()
    )
    return expr(
        "CASE WHEN geometry.parts IS NULL THEN array('missing') WHEN size(geometry.parts) = 0 THEN array('empty') "
        f"WHEN geometry.bbox IS NULL THEN array('unusable') ELSE array({faults_sql}) END"
    )


def _find_self_intersections(layer: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys of geometries with crossing edges. Only edge runs whose bounding boxes intersect are compared."""
    runs = filter_usable_geometries(layer).select(*keys, edge_runs().alias("runs"))
    for side in ("a_", "b_"):
        runs = runs.selectExpr(
            "*", f"posexplode_outer(runs) AS ({side}place, {side}run)"
        )
    candidates = runs.filter(
        f"a_place <= b_place AND {edges.boxes_intersect_sql('a_run.', 'b_run.')}"
    )
    edge_pairs = explode_edges(explode_edges(candidates, "a_"), "b_")
    has_crossing = expr(f"bool_or({edges.edges_cross_sql('a_', 'b_')}) AS crossed")
    return edge_pairs.groupBy(*keys).agg(has_crossing).filter("crossed").drop("crossed")
