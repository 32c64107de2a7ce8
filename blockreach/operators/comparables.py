"""K-nearest-neighbour search among points of the same kind within a distance, such as a listing's comparable homes.

Co-located points share one query, and only the first few of them can be neighbour candidates. The search radius is
adaptive: if a location's own cell at some level already holds enough points, the cell's diagonal bounds the search.
This avoids quadratic growth in the number of pairs at default geocodes and in dense centres.
Only rows in and around dense cells go through these steps. All other rows go straight to the search.

Each query stays in its own tile and carries its location's rows; candidates in range are replicated to that tile. Pairs
are thus ranked and collected in the task that finds them. Only results for hot locations and tiles are shuffled again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    get,
    hypot,
    isnotnull,
    lit,
    rint,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from blockreach.functions.sqltext import quoted
from blockreach.operators.layers import centres
from blockreach.operators.ordering import top_n_per_group
from blockreach.operators.skew import (
    ROWS_PER_PIECE,
    hot_keys,
    null_safe_join,
    skew_join,
    replicate_hot_keys,
    salt_hot_keys,
    max_salt_buckets,
)
from blockreach.operators.spatial_join import RESOLUTION_M
from blockreach.session import repartition_for_tasks, materialize

# The search radius at level n is the full distance divided by this ratio to the power n.
_LEVEL_RATIO = 3.0
_NUM_LEVELS = 12
# Cell side as a fraction of the search radius, chosen so that the diagonal is within the radius.
_CELL_SIDE = 0.7

# The kind is wrapped in a struct so that a plain equi-join is null-safe and preserves its partitioning.
_TILE_KEYS = ["cell_x", "cell_y", "level", "_kind"]
_SALTED_TILE_KEYS = [*_TILE_KEYS, "_salt"]
# Each task sorts the pairs it finds, so target this many query-candidate comparisons per task. Each row that it must
# sort for the join counts as a few extra comparisons.
_MEETINGS_PER_TASK = 1_000_000
_PAIRS_PER_ROW = 5


def with_neighbours(
    layer: DataFrame,
    key: str,
    kind: str,
    value_cols: Sequence[str],
    k: int,
    distance: float,
) -> DataFrame:
    """Add ``neighbours`` to each usable row: the ``k`` nearest other rows of the same ``kind`` within ``distance``.

    Neighbours are ordered by the distance between centres, then by their unique ``key``. Each is a struct of its key,
    ``value_cols`` and ``distance_m``. Rows with identical coordinates are neighbours at distance 0.
    """
    if k < 1 or not 0 < distance < math.inf:
        raise ValueError(f"k and the distance must be positive, got {k} and {distance}")
    # Search for k + 1 neighbours, because a row also matches itself.
    location_keys, limit = [kind, "x", "y"], k + 1
    points = centres(layer).drop("geometry")
    row = struct(*[quoted(name) for name in points.drop("x", "y").columns]).alias("row")
    rows = materialize(
        _with_density(
            materialize(points.select(*location_keys, row)), key, kind, limit, distance
        )
    )
    near_dense = materialize(rows.filter("_dense IS NOT NULL"))
    dense, halo = (
        near_dense.filter(condition).drop("_dense")
        for condition in ("_dense", "NOT _dense")
    )
    top_rows = materialize(
        top_n_per_group(dense, location_keys, [col("row")[key]], limit)
    )
    refined = materialize(_assign_search_levels(top_rows, kind, limit, distance))
    queries = (
        rows.filter("_dense IS NOT TRUE")
        .drop("_dense")
        .withColumn("level", lit(0))
        .unionByName(refined)
    )

    other = struct(
        *[col("row")[name].alias(name) for name in (key, *value_cols)]
    ).alias("other")
    replicated = _replicate_to_search_levels(
        halo.unionByName(refined.drop("level")).select(*location_keys, other),
        refined,
        kind,
        distance,
    )
    candidates = (
        queries.select(*location_keys, other)
        .withColumn("level", lit(0))
        .unionByName(replicated)
    )
    knn_lists = materialize(
        _collect_nearest(
            _find_pairs_within_radius(queries, candidates, kind, limit, distance),
            kind,
            limit,
        )
    )

    others = F.filter("nearest", lambda entry: entry.other[key] != col("row")[key])
    neighbours = transform(
        F.slice(others, 1, k),
        lambda entry: entry.other.withField("distance_m", entry.distance_m),
    )
    return _assign_neighbours_to_rows(knn_lists, dense, key, kind, limit).select(
        "row.*", neighbours.alias("neighbours")
    )


def median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values for even lengths; null if it is empty."""
    ordered = sort_array(values)
    count = array_size(values)
    return (
        get(ordered, shiftright(count - 1, 1)) / 2
        + get(ordered, shiftright(count, 1)) / 2
    )


def _reach(distance: float) -> Column:
    return distance / F.pow(lit(_LEVEL_RATIO), "level") + RESOLUTION_M / 2


def _with_density(
    rows: DataFrame, key: str, kind: str, min_points: int, distance: float
) -> DataFrame:
    """Add ``_dense``: whether the row's level-1 cell has at least ``min_points`` rows; null if no such cell is near."""
    binned = _with_cell(rows.withColumn("level", lit(1)), distance)
    cell_keys = [kind, "cell_x", "cell_y"]
    dense_cells = materialize(
        binned.groupBy(*cell_keys).count().filter(col("count") >= min_points)
    )
    max_offset = math.ceil(1 / _CELL_SIDE)
    offset = explode(lit(list(range(-max_offset, max_offset + 1))))
    expanded = dense_cells.withColumn("_step_x", offset).withColumn("_step_y", offset)
    expanded = expanded.withColumns(
        {f"cell_{axis}": expr(f"cell_{axis} + _step_{axis}") for axis in "xy"}
    )
    nearby_cells = materialize(
        expanded.groupBy(*cell_keys).agg(
            expr("any(_step_x = 0 AND _step_y = 0) AS _dense")
        )
    )
    binned = binned.withColumn("_key", col("row")[key])
    return skew_join(
        binned, nearby_cells, cell_keys, ["_key", "x", "y"], loads=dense_cells
    ).select(*rows.columns, "_dense")


def _assign_search_levels(
    top_rows: DataFrame, kind: str, min_points: int, distance: float
) -> DataFrame:
    """Assign the top rows of each dense location the finest ``level`` whose cell has at least ``min_points`` points."""
    location_keys = [kind, "x", "y"]
    cell_keys = [kind, "level", "cell_x", "cell_y"]
    binned = _with_cell(
        top_rows.withColumn("level", explode(lit(list(range(2, _NUM_LEVELS))))),
        distance,
    )
    dense_cells = materialize(
        binned.groupBy(*cell_keys).count().filter(col("count") >= min_points)
    )
    matched = skew_join(
        binned.filter("place = 1"),
        dense_cells,
        cell_keys,
        ["x", "y"],
        "inner",
        loads=dense_cells,
    )
    max_levels = materialize(
        matched.groupBy(*location_keys).agg(F.max("level").alias("level"))
    )
    # Each location has at most min_points rows left, so use that bound instead of counting them.
    with_levels = skew_join(
        top_rows,
        max_levels,
        location_keys,
        ["place"],
        loads=max_levels.withColumn("count", lit(min_points)),
    )
    return with_levels.fillna(1, ["level"]).drop("place")


def _replicate_to_search_levels(
    points: DataFrame, queries: DataFrame, kind: str, distance: float
) -> DataFrame:
    """Replicate each point to every ``level`` at which a query's search radius overlaps the point's tile."""
    query_tiles = materialize(
        _replicate_to_nearby_tiles(queries, kind, distance)
        .select(_TILE_KEYS)
        .distinct()
    )
    (levels,) = query_tiles.agg(collect_set("level")).first()
    candidates = _with_tile(
        points.withColumn("level", explode(lit(levels or [1]))), kind, distance
    )
    return materialize(
        skew_join(candidates, query_tiles, _TILE_KEYS, ["x", "y"], "inner").select(
            *points.columns, "level"
        )
    )


def _find_pairs_within_radius(
    queries: DataFrame, candidates: DataFrame, kind: str, limit: int, distance: float
) -> DataFrame:
    """Join each query location to every ``other`` point within its level's search radius, adding ``distance_m``.

    Pairs stay partitioned by ``_SALTED_TILE_KEYS``; a query flagged ``_split`` spans several salt buckets. The
    location's ``members`` are only set on its pairs at distance 0.
    """
    candidates = _replicate_to_nearby_tiles(candidates, kind, distance)
    candidates = candidates.select(
        *_TILE_KEYS, col("x").alias("other_x"), col("y").alias("other_y"), "other"
    )
    queries = _with_tile(queries, kind, distance).select(*_TILE_KEYS, "x", "y", "row")
    indicators = candidates.selectExpr(
        *_TILE_KEYS, "1 AS count", "0 AS searches"
    ).union(queries.selectExpr(*_TILE_KEYS, "0", "1"))
    tile_counts = materialize(
        indicators.groupBy(*_TILE_KEYS).agg(
            *[F.sum(name).alias(name) for name in ("count", "searches")]
        )
    )
    (join_cost,) = tile_counts.selectExpr(
        f"sum(double(count) * searches + {_PAIRS_PER_ROW} * (count + searches))"
    ).first()

    # Only the candidate side can be skewed: a tile has few query locations, or they would have moved to a finer level.
    hot_tiles = hot_keys(
        tile_counts.drop("searches"),
        ROWS_PER_PIECE,
        max_salt_buckets(tile_counts.sparkSession),
    )
    queries = null_safe_join(queries, hot_tiles, _TILE_KEYS, "left").withColumn(
        "_split", isnotnull("_pieces")
    )
    queries = replicate_hot_keys(
        queries.drop("_pieces"), hot_tiles, _TILE_KEYS, "_salt"
    )
    candidates = salt_hot_keys(
        candidates, hot_tiles, _TILE_KEYS, ["other_x", "other_y"], "_salt"
    )
    num_tasks = max(
        (join_cost or 0) / _MEETINGS_PER_TASK,
        int(tile_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    queries, candidates = (
        repartition_for_tasks(side, num_tasks, *_SALTED_TILE_KEYS)
        for side in (queries, candidates)
    )
    # Force a sort-merge join: Spark's size estimate ignores the per-tile replication, so auto-broadcast is unsafe.
    pairs = candidates.join(
        _group_by_location(queries, limit).hint("merge"), _SALTED_TILE_KEYS
    )
    pair_distance = hypot(col("other_x") - col("x"), col("other_y") - col("y"))
    pairs = pairs.filter(pair_distance <= _reach(distance)).withColumn(
        "distance_m", rint(pair_distance / RESOLUTION_M) * RESOLUTION_M
    )
    return pairs.withColumn("members", expr("if(distance_m = 0, members, NULL)"))


def _group_by_location(queries: DataFrame, limit: int) -> DataFrame:
    """Keep one query per location and salted tile, with its rows as ``members`` (null if possibly truncated)."""
    window = Window.partitionBy(*_SALTED_TILE_KEYS, "x", "y").orderBy(lit(0))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    locations = queries.withColumns(
        {
            "members": collect_list("row").over(full_window),
            "place": row_number().over(window),
        }
    )
    members = when(array_size("members") < limit, col("members"))
    return (
        locations.filter("place = 1")
        .withColumn("members", members)
        .drop("row", "place")
    )


def _collect_nearest(pairs: DataFrame, kind: str, limit: int) -> DataFrame:
    """Collect the ``limit`` closest pairs per location and salted tile as ``nearest``, keeping its ``members``."""
    # The key is the first field of ``other``. Sorting by that field alone would add a copy of it to every pair.
    query_keys = ["x", "y", *_SALTED_TILE_KEYS]
    sort_cols = [col("distance_m"), col("other")]
    full_window = (
        Window.partitionBy(query_keys)
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    nearest = collect_list(struct(*sort_cols)).over(full_window)
    # A location is at distance 0 from itself, so its first pair has the members.
    knn_lists = (
        top_n_per_group(pairs, query_keys, sort_cols, limit)
        .withColumn("nearest", nearest)
        .filter("place = 1")
    )
    return knn_lists.select(
        col("_kind")[kind].alias(kind), "x", "y", "members", "nearest", "_split"
    )


def _assign_neighbours_to_rows(
    knn_lists: DataFrame, dense: DataFrame, key: str, kind: str, limit: int
) -> DataFrame:
    """Return each ``row`` with its location's ``nearest``. Where ``members`` is null, the rows come from ``dense``."""
    location_keys = [kind, "x", "y"]
    is_complete = expr("members IS NOT NULL AND NOT _split")
    members = F.first("members", ignorenulls=True).alias("members")
    nearest = F.slice(sort_array(flatten(collect_list("nearest"))), 1, limit).alias(
        "nearest"
    )
    merged = materialize(
        knn_lists.filter(~is_complete).groupBy(*location_keys).agg(members, nearest)
    )
    combined = knn_lists.filter(is_complete).drop("_split").unionByName(merged)
    dense = dense.withColumn("_key", col("row")[key])
    hot_rows = skew_join(
        dense,
        merged.filter("members IS NULL").drop("members"),
        location_keys,
        ["_key"],
        "inner",
    )
    return combined.select(explode("members").alias("row"), "nearest").union(
        hot_rows.select("row", "nearest")
    )


def _with_cell(points: DataFrame, distance: float) -> DataFrame:
    """Add the grid cell that contains each point at its ``level``."""
    cell_size = _CELL_SIDE * _reach(distance)
    return points.withColumns(
        {f"cell_{axis}": floor(col(axis) / cell_size) for axis in "xy"}
    )


def _with_tile(points: DataFrame, kind: str, distance: float) -> DataFrame:
    """Add the ``_TILE_KEYS`` of the tile containing each point. Tile width is twice the level's search radius."""
    cell_cols = {
        f"cell_{axis}": floor(col(axis) / (2 * _reach(distance))) for axis in "xy"
    }
    return points.withColumns({**cell_cols, "_kind": struct(kind)})


def _replicate_to_nearby_tiles(
    points: DataFrame, kind: str, distance: float
) -> DataFrame:
    """Replicate each point to every tile (``_TILE_KEYS``) that its level's search radius overlaps."""
    radius = _reach(distance)
    for axis in "xy":
        first, last = (
            floor((col(axis) + sign * radius) / (2 * radius)) for sign in (-1, 1)
        )
        points = points.withColumn(f"cell_{axis}", explode(sequence(first, last)))
    return points.withColumn("_kind", struct(kind))
