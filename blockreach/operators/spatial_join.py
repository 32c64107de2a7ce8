"""Exact distance joins between layers of points, lines and polygons.

``grid`` generates candidate pairs, bounding-box checks resolve most of them, and ``contact`` tests the rest edge by edge.
Both layers are reprojected to metres, and unusable geometries match nothing. Pass the larger layer on the left. Its
attributes must uniquely identify its rows; they become grouping keys, so pass only those that are needed. Long lines
belong on the right, where ``traversal`` splits them into segments; a pair's distance is the minimum over its segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when
from pyspark.sql.types import LongType, NumericType

from blockreach.functions.edges import box_distance_sql, distance_upper_bound_sql
from blockreach.functions.sqltext import double, quoted
from blockreach.operators import contact
from blockreach.operators.contact import SQUARED_DISTANCE
from blockreach.operators.grid import (
    SALTED_JOIN_KEYS,
    SINGLE_PARTITION_COL,
    join_by_bbox,
    repartition_matches,
    is_shuffled,
)
from blockreach.operators.layers import attribute_columns, reproject
from blockreach.operators.skew import repeat_rows
from blockreach.session import materialize

# Distance precision in metres. It is far above floating-point error, so a point on an edge is at
# distance 0, a pair exactly at the distance limit matches, and equal distances tie.
RESOLUTION_M = 1e-7


class PairCondition(NamedTuple):
    """SQL join conditions that a pair must satisfy in addition to the distance limit.

    The right row's bigint ``lane`` must be in the left row's array of distinct ``lanes``, which makes it part of the
    join key. ``condition`` is a predicate over both rows.
    """

    lanes: str
    lane: str
    condition: str


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    distance: float = 0.0,
    how: str = "left",
) -> DataFrame:
    """Return the attributes and ``distance_m`` of every pair of rows within ``distance``.

    ``key`` identifies the left rows. Duplicate right rows produce duplicate pairs. With ``how="left"``,
    an unmatched left row produces one row padded with nulls.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', got {how!r}")
    distinct_right = (
        reproject(right)
        .groupBy(*map(quoted, right.columns))
        .agg(count("*").alias("_copies"))
    )
    pairs = repeat_rows(
        distance_join(left, distinct_right, distance, stored=how == "left"), "_copies"
    )
    if how == "inner":
        return pairs
    # Joining the pairs back by key would shuffle them all and send a hot key's pairs to one task.
    unmatched = left.drop("geometry").join(
        pairs.select(key).distinct(), key, "left_anti"
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    distance: float,
    cell: float | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return the attributes and minimum ``distance_m`` of every pair within ``distance``.

    Set ``stored`` to materialize the join, so the result can be read several times without recomputing it.
    """
    pairs = candidate_pairs(left, right, distance, cell)
    keys = [
        *attribute_columns(left),
        *attribute_columns(right),
        "b_shape" if _has_split_lines(pairs) else "b_row",
    ]
    distances = measure_pairs(
        pairs, [*keys, *_join_location_columns(pairs)], _squared_limit_sql(distance)
    ).drop(*SALTED_JOIN_KEYS)
    if SINGLE_PARTITION_COL not in pairs.columns:
        distances = distances.drop("b_shape", "b_row")
        return materialize(distances) if stored else distances
    # Only a left row that spans several cells can match a line more than once, so only its pairs are shuffled.
    distances = materialize(distances)
    pair_keys = [quoted(name) for name in keys]
    multi_cell_pairs = repartition_matches(
        distances.filter(f"NOT {SINGLE_PARTITION_COL}"), pairs, *pair_keys
    )
    deduplicated = multi_cell_pairs.groupBy(*pair_keys).agg(
        F.min("distance_m").alias("distance_m")
    )
    return (
        distances.filter(SINGLE_PARTITION_COL)
        .drop(SINGLE_PARTITION_COL)
        .unionByName(deduplicated)
        .drop("b_shape")
    )


def pairs_within(
    left: DataFrame, right: DataFrame, distance: float, cell: float | None = None
) -> DataFrame:
    """Return the same pairs as ``distance_join`` without the distance, so most pairs skip the edge tests."""
    pairs = candidate_pairs(left, right, distance, cell)
    columns = attribute_columns(left) + attribute_columns(right)
    matches = _partial_sums(
        pairs,
        [],
        [distance],
        [*columns, "b_shape" if _has_split_lines(pairs) else "b_row"],
        [],
    )
    return matches.select(*map(quoted, columns))


def sum_within(
    left: DataFrame,
    right: DataFrame,
    distance: float,
    by: Sequence[str],
    sum_cols: Sequence[str],
    pairing: PairCondition | None = None,
) -> DataFrame:
    """Sum columns of either side over the pairs within ``distance``, grouped by columns of either side.

    Pairs are aggregated map-side. Only partial sums and, after a broadcast join, borderline pairs are shuffled.
    """
    pairs = candidate_pairs(left, right, distance, pairing=pairing)
    left_keys = attribute_columns(left)
    return _merge_partial_sums(
        _partial_sums(pairs, left_keys, [distance], by, sum_cols),
        pairs,
        left_keys,
        by,
        sum_cols,
    )


def sum_by_radius(
    left: DataFrame,
    right: DataFrame,
    radii: Sequence[float],
    by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Run ``sum_within`` for ascending radii in one join. ``band`` is the index of the smallest radius containing a pair."""
    if list(radii) != sorted(set(radii)):
        raise ValueError(f"the radii must ascend, got {list(radii)}")
    pairs = candidate_pairs(left, right, radii[-1])
    left_keys = attribute_columns(left)
    return _merge_partial_sums(
        _partial_sums(pairs, left_keys, radii, by, sum_cols),
        pairs,
        left_keys,
        [*by, "band"],
        sum_cols,
    )


def sum_inner_and_list_outer(
    left: DataFrame,
    right: DataFrame,
    inner_radius: float,
    outer_radius: float,
    key: str,
    right_id: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Per left ``key``, sum the pairs within ``inner_radius`` and return a row for each other pair within ``outer_radius``.

    The ``right_id`` column numbers the right rows from 0. It is null on the aggregated rows.
    """
    pairs = candidate_pairs(left, right, outer_radius)
    if not _has_split_lines(pairs):
        pairs = pairs.withColumn(
            right_id,
            expr(
                f"if(_reach > {_squared_limit_sql(inner_radius)}, {quoted(right_id)}, -1L)"
            ),
        )
    partial_sums = _partial_sums(
        pairs, [key], [inner_radius, outer_radius], [key, right_id], sum_cols
    )
    return partial_sums.groupBy(
        key, when(col("band") == 1, col(right_id)).alias(right_id)
    ).agg(*_sums(sum_cols))


def measure_pairs(
    pairs: DataFrame, keys: Sequence[str], squared_limit: str
) -> DataFrame:
    """Return the ``keys`` and ``distance_m`` of the candidate pairs within ``squared_limit``, a squared distance in SQL.

    ``pairs`` has the outlines and flattened bounding boxes of both sides, prefixed with ``a_`` and ``b_``.
    """
    # Pad the bound slightly, so that a pair whose distance equals it is not lost to floating-point error.
    upper_bound = f"{distance_upper_bound_sql('a_', 'b_')} * 1.000001D + 1e-6D"
    edge_pairs = contact.explode_edge_pairs(
        pairs.selectExpr("*", f"least({squared_limit}, {upper_bound}) AS _bound")
    )
    aggregated = edge_pairs.groupBy(*map(quoted, keys)).agg(
        F.max("_bound").alias("_bound"), *contact.distance_aggregates()
    )
    scale = double(1 / RESOLUTION_M)
    distance = f"rint(sqrt({SQUARED_DISTANCE}) * {scale}) / {scale} AS distance_m"
    return aggregated.filter(f"{SQUARED_DISTANCE} <= _bound").selectExpr(
        *map(quoted, keys), distance
    )


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    distance: float,
    cell: float | None = None,
    pairing: PairCondition | None = None,
) -> DataFrame:
    """Return pairs with nearby bounding boxes, and lower (``_gap``) and upper (``_reach``) bounds on their squared distance."""
    shared = set(attribute_columns(left)) & set(attribute_columns(right))
    if shared:
        raise ValueError(
            f"both layers have the column {', '.join(sorted(shared))}; rename it on one side"
        )
    left = contact.prepare_outlines(left, "a_")
    right = contact.prepare_outlines(right, "b_")
    if pairing:
        left = left.withColumn("a_lane", expr(f"explode({pairing.lanes})"))
        right = right.withColumn("b_lane", expr(pairing.lane))
    pairs = join_by_bbox(
        left, right, distance + RESOLUTION_M / 2, contact.RUN_BYTES, cell, cut=True
    )
    pairs = pairs.filter(pairing.condition) if pairing else pairs
    return pairs.selectExpr(
        "*",
        f"{box_distance_sql('a_', 'b_')} AS _gap",
        f"{distance_upper_bound_sql('a_', 'b_')} AS _reach",
    )


def _partial_sums(
    pairs: DataFrame,
    left_keys: Sequence[str],
    radii: Sequence[float],
    by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return partial sums with their ``band``: one row per group for pairs resolved by their bounds, and one per other pair."""
    limits = [_squared_limit_sql(radius) for radius in radii]
    is_match = f"band < {len(radii)}"

    def band_sql(squared_distance: str) -> str:
        return " + ".join(f"int({squared_distance} > {limit})" for limit in limits)

    # Only radii between the lower and upper bounds need edge tests. A pair with no such radius is already resolved.
    largest_unresolved = " ".join(
        f"WHEN _reach > {limit} THEN {limit}" for limit in reversed(limits)
    )
    smallest_unresolved = " ".join(
        f"WHEN _gap <= {limit} THEN {limit}" for limit in limits
    )
    pairs = pairs.selectExpr(
        "*",
        f"CASE {largest_unresolved} ELSE -1D END AS _bound",
        f"{band_sql('_reach')} AS band",
    )
    is_resolved = "_gap > _bound"
    edge_pairs = contact.explode_edge_pairs(
        pairs,
        settled=is_resolved,
        certain=is_match,
        enough=f"CASE {smallest_unresolved} END",
    )

    exact_band = expr(f"least(band, {band_sql(SQUARED_DISTANCE)}) AS band")
    if _has_split_lines(pairs):
        pair_keys = [
            quoted(name)
            for name in dict.fromkeys([*by, *left_keys, *sum_cols, "b_shape"])
        ]
        line_pairs = edge_pairs.groupBy(*pair_keys, *_join_location_columns(pairs)).agg(
            F.min("band").alias("band"), *contact.distance_aggregates()
        )
        matches = line_pairs.select(
            *pair_keys, *_join_location_columns(pairs), exact_band
        ).filter(is_match)
        if SINGLE_PARTITION_COL in pairs.columns:
            matches = _deduplicate_line_pairs(matches, pairs, left_keys, by, sum_cols)
        return matches.select(*map(quoted, [*by, "band", *sum_cols]))
    pair_id_cols = [expr(f"if({is_resolved}, -1L, b_row) AS _pair")]
    for name in (name for name in left_keys if name not in by):
        # Spark's fast aggregation hash map does not support null keys.
        placeholder = (
            "0" if isinstance(pairs.schema[name].dataType, NumericType) else "NULL"
        )
        pair_id_cols.append(expr(f"if({is_resolved}, {placeholder}, {quoted(name)})"))
    grouped = edge_pairs.groupBy(
        *map(quoted, by), "band", *pair_id_cols, *SALTED_JOIN_KEYS
    )
    aggregated = grouped.agg(
        count("*").alias("_rows"), *_sums(sum_cols), *contact.distance_aggregates()
    )
    deduplicated_sums = [_deduplicated_amount(aggregated, name) for name in sum_cols]
    return aggregated.select(
        *map(quoted, by), exact_band, *deduplicated_sums, *SALTED_JOIN_KEYS
    ).filter(is_match)


def _merge_partial_sums(
    partial_sums: DataFrame,
    pairs: DataFrame,
    left_keys: Sequence[str],
    by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Total the output of ``_partial_sums``.

    A left row may have many groups, so after a shuffle join the partition count scales with the join's. The groups
    of one left row share a partition, so a later window or join on its key can reuse the partitioning.
    """
    group_keys = [quoted(name) for name in by]
    is_per_row = left_keys and set(left_keys) <= set(by)
    partition_keys = [quoted(name) for name in (left_keys if is_per_row else by)]
    if is_shuffled(pairs) and not _has_split_lines(pairs):
        partial_sums = repartition_matches(
            partial_sums.groupBy(*group_keys, *SALTED_JOIN_KEYS).agg(*_sums(sum_cols)),
            pairs,
            *partition_keys,
        )
    elif is_shuffled(pairs) and is_per_row:
        partial_sums = repartition_matches(partial_sums, pairs, *partition_keys)
    return partial_sums.groupBy(*group_keys).agg(*_sums(sum_cols))


def _deduplicate_line_pairs(
    matches: DataFrame,
    pairs: DataFrame,
    left_keys: Sequence[str],
    by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Sum the pairs confined to one partition, and deduplicate the rest, keeping each pair's minimum ``band``."""
    group_keys = [quoted(name) for name in by]
    is_sum = isnull("_pair")
    pair_id = when(
        ~col(SINGLE_PARTITION_COL), struct(*map(quoted, left_keys), "b_shape")
    ).alias("_pair")
    sums = matches.groupBy(*group_keys, "band", pair_id, *SALTED_JOIN_KEYS).agg(
        count("*"), *_sums(sum_cols)
    )
    grouped = repartition_matches(sums, pairs, *group_keys, "_pair").groupBy(
        *group_keys, "_pair", when(is_sum, col("band"))
    )
    deduplicated_sums = [
        when(is_sum, F.sum(quoted(name))).otherwise(F.max(quoted(name))).alias(name)
        for name in sum_cols
    ]
    return grouped.agg(F.min("band").alias("band"), *deduplicated_sums)


def _has_split_lines(pairs: DataFrame) -> bool:
    return "b_shape" in pairs.columns


def _join_location_columns(pairs: DataFrame) -> list[str]:
    return [
        name
        for name in (*SALTED_JOIN_KEYS, SINGLE_PARTITION_COL)
        if name in pairs.columns
    ]


def _deduplicated_amount(aggregated: DataFrame, sum_col: str) -> Column:
    """Divide an unresolved pair's sum by its row count, since its value is repeated on each of its edge rows."""
    division_op = (
        "DIV" if isinstance(aggregated.schema[sum_col].dataType, LongType) else "/"
    )
    return expr(f"{quoted(sum_col)} {division_op} if(_pair < 0, 1L, _rows)").alias(
        sum_col
    )


def _squared_limit_sql(distance: float) -> str:
    return double((distance + RESOLUTION_M / 2) ** 2)


def _sums(sum_cols: Sequence[str]) -> list[Column]:
    return [F.sum(quoted(name)).alias(name) for name in sum_cols]
