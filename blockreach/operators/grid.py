"""Candidate pairs for spatial joins: an equi-join on the grid cells that bounding boxes cover.

This is a partition-based join (Patel and DeWitt, SIGMOD 1996). A pair that shares several cells is kept only
in the one containing the lower left corner of the boxes' overlap (Dittrich and Seeger, ICDE 2000), so no
``distinct`` is needed. The rare geometries that would cover too many cells use coarser grids: a pair is joined on
the grid of its larger geometry. Rows may also have a *lane*, an additional equi-join key. It is hashed into
the cell key, so rows in different lanes never match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from blockreach.functions.edges import box_distance_sql, boxes_intersect_sql
from blockreach.functions.geometry import BOX_FIELDS
from blockreach.functions.sqltext import double
from blockreach.operators import traversal
from blockreach.operators.skew import (
    hot_keys,
    replicate_hot_keys,
    salt_hot_keys,
    max_salt_buckets,
)
from blockreach.session import broadcast_threshold, repartition_for_tasks, materialize

# The keys a pair was joined on. After a shuffle join, an aggregation that also groups by them needs no further shuffle.
SALTED_JOIN_KEYS = ("_cell", "_salt")
# Flags left rows that match all pieces of a split line under a single salted join key.
SINGLE_PARTITION_COL = "_one_place"

BROADCAST_SETTING = "spark.blockreach.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 128

_MIN_CELL_M = 250.0
_ROWS_PER_CELL_PIECE = 1_000
# Target number of candidate pairs per task, since a task buffers its matches until they are aggregated.
# Each row that it must sort counts as a few extra pairs.
_MEETINGS_PER_TASK = 2_000_000
_PAIRS_PER_ROW = 5
# Approximate cap on right-side bytes per task, since a task also sorts the right rows with their outlines.
_RIGHT_BYTES_PER_TASK = 128 << 20
# Cap on the bytes a task produces when replicating right rows to their cells, since it buffers them until they are sent.
_COPIED_BYTES_PER_TASK = 512 << 20
# A join task outputs far fewer rows than it compares, so one downstream task handles the output of several.
_JOIN_TASKS_PER_OUTPUT_PARTITION = 4

# Maximum width of a box in cells at its own grid level, and the cell size ratio between consecutive levels.
_SPAN = 32
_MAX_LEVEL = 2


class _ReplicatedSize(NamedTuple):
    """Estimated size in bytes of the materialized right side after replication to grid cells."""

    total: float
    fullest_task: float


def join_by_bbox(
    left: DataFrame | None,
    right: DataFrame,
    distance: float,
    payload_bytes_sql: str,
    cell: float | None = None,
    cut: bool = False,
) -> DataFrame:
    """Return each pair of rows whose ``bbox`` structs are within ``distance`` exactly once, with all other columns.

    The boxes are returned as ``a_xmin`` to ``a_ymax`` and ``b_xmin`` to ``b_ymax``, and ``b_row`` identifies the
    right row. ``right`` should be the smaller side. Its size is estimated with ``payload_bytes_sql``, a SQL expression
    for a row's payload size. If its replicated size fits in ``spark.blockreach.broadcastBytes``, it is broadcast and
    the left side is not shuffled. Otherwise both sides are shuffled by cell, with hot cells salted, and the number
    of tasks scales with the candidate pairs and the replicated size.

    If the sides have the columns ``a_lane`` and ``b_lane``, these must be equal. With ``cut``, ``right`` must come from
    ``contact.prepare_outlines``, and its long lines are split into pieces. Pairs are then returned per piece, with
    ``b_shape`` identifying the original line. After a shuffle join they also have ``SINGLE_PARTITION_COL``.

    If ``left`` is None, ``right`` is self-joined at distance 0, including self-pairs, and is computed, materialized and
    counted only once. Its other columns must start with ``b_``, and are returned with ``a_`` for the left side.
    """
    if not 0 <= distance < float("inf"):
        raise ValueError(
            f"the distance must be finite and not negative, got {distance}"
        )
    is_self_join = left is None
    if is_self_join and (distance or cut):
        raise ValueError("a distance or cut lines need a left side")
    cell = cell or max(2.0 * distance, _MIN_CELL_M)
    right, sizes, right_level = _materialize_with_stats(
        flatten_box(right, "b_"), distance, cell, payload_bytes_sql, cut
    )
    left = (
        _rename_right_to_left(right)
        if is_self_join
        else _with_level(flatten_box(left, "a_"), "a_", 0.0, cell)
    )
    left_cells = _with_cells(left, "a_", 0.0, cell, right_level or 0)
    if sizes.total <= _get_broadcast_threshold(left.sparkSession):
        right_cells = _with_cells(right, "b_", distance, cell, _MAX_LEVEL).drop(
            "_level", "_size"
        )
        pairs = _once_each(left_cells.join(broadcast(right_cells), "_cell"), distance)
        return pairs.withColumns(dict.fromkeys(SALTED_JOIN_KEYS, lit(0)))

    cell_stats = materialize(
        left_cells.groupBy("_cell").agg(
            count("*").alias("count"), F.max("a_level").alias("top")
        )
    )
    left_level = (
        right_level if is_self_join else cell_stats.agg(F.max("top")).first()[0]
    )
    if sizes.fullest_task > _COPIED_BYTES_PER_TASK:
        # Input splits are sized by compressed bytes, so one task's rows may expand to gigabytes when replicated.
        right = repartition_for_tasks(
            right, sizes.total / _RIGHT_BYTES_PER_TASK, "b_row"
        )
    right_cells = _with_cells(right, "b_", distance, cell, left_level or 0).drop(
        "_level", "_size"
    )
    if is_self_join:
        joined = join_cells(None, cell_stats.drop("top"), right_cells, sizes.total)
        level = greatest("a_level", "b_level")
        return _once_each(
            joined.withColumns(
                {"_level": level, "_size": cell * F.pow(lit(_SPAN), level)}
            ),
            distance,
        )
    pairs = _once_each(
        join_cells(left_cells, cell_stats.drop("top"), right_cells, sizes.total),
        distance,
    )
    if "b_shape" not in pairs.columns:
        return pairs
    in_one_cell = " AND ".join(
        f"floor(a_{k}min / {double(cell)}) = floor(a_{k}max / {double(cell)})"
        for k in "xy"
    )
    return pairs.withColumn(
        SINGLE_PARTITION_COL, expr("false" if right_level else in_one_cell)
    )


def join_cells(
    left: DataFrame | None,
    left_counts: DataFrame,
    right: DataFrame,
    right_bytes: float = 0,
) -> DataFrame:
    """Join on ``_cell``, given the left row ``count`` per cell. The result stays partitioned by ``SALTED_JOIN_KEYS``.

    Hot cells on either side are salted (the right side by ``b_row``), and the other side is replicated to every salt
    bucket. Right rows that share a ``b_shape`` get the same salt. If the right rows are wide, pass their total size
    as ``right_bytes``. If ``left`` is None, ``right`` is self-joined.
    """
    num_buckets = max_salt_buckets(right.sparkSession)
    on = ["_cell"]
    right_counts = (
        left_counts if left is None else materialize(right.groupBy(*on).count())
    )
    # Both sides of a self-join are partitioned identically unless a cell is salted.
    can_reuse_shuffle = (
        left is None
        and not left_counts.filter(col("count") > _ROWS_PER_CELL_PIECE).count()
    )
    left = _rename_right_to_left(right) if left is None else left
    hot_left, hot_right = (
        hot_keys(counts, _ROWS_PER_CELL_PIECE, num_buckets)
        for counts in (left_counts, right_counts)
    )
    left = replicate_hot_keys(
        salt_hot_keys(left, hot_left, on, left.columns, "_a"), hot_right, on, "_b"
    )
    shape_id_col = "b_shape" if "b_shape" in right.columns else "b_row"
    right = replicate_hot_keys(
        salt_hot_keys(right, hot_right, on, [shape_id_col], "_b"), hot_left, on, "_a"
    )
    left, right = (
        side.selectExpr("*", f"_a * {num_buckets} + _b AS _salt").drop("_a", "_b")
        for side in (left, right)
    )
    num_tasks = max(
        _estimate_join_cost(left_counts, right_counts) / _MEETINGS_PER_TASK,
        right_bytes / _RIGHT_BYTES_PER_TASK,
    )
    if can_reuse_shuffle:
        # Spark reuses the exchange if both sides use the same columns, but then enforces no minimum number of tasks.
        min_tasks = int(right.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        right = repartition_for_tasks(
            right, max(num_tasks, min_tasks), *SALTED_JOIN_KEYS
        )
        left = _rename_right_to_left(right)
    else:
        left, right = (
            repartition_for_tasks(side, num_tasks, *SALTED_JOIN_KEYS)
            for side in (left, right)
        )
    # Spark's size estimate ignores per-cell replication, so force a sort-merge join to prevent an automatic broadcast.
    return left.join(right.hint("merge"), list(SALTED_JOIN_KEYS)).withMetadata(
        "b_row", {"tasks": num_tasks}
    )


def is_shuffled(pairs: DataFrame) -> bool:
    """Return whether the pairs come from the shuffle join in ``join_cells`` rather than a broadcast join."""
    return "tasks" in pairs.schema["b_row"].metadata


def repartition_matches(found: DataFrame, pairs: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``found`` by ``keys``, scaling the partition count with the shuffle join that produced ``pairs``."""
    return repartition_for_tasks(
        found,
        pairs.schema["b_row"].metadata["tasks"] / _JOIN_TASKS_PER_OUTPUT_PARTITION,
        *keys,
    )


def flatten_box(df: DataFrame, prefix: str) -> DataFrame:
    """Flatten the ``bbox`` struct into four prefixed columns."""
    return df.selectExpr("*", *[f"bbox.{k} AS {prefix}{k}" for k in BOX_FIELDS]).drop(
        "bbox"
    )


def with_halo_tiles(points: DataFrame, size: float, halo: float) -> DataFrame:
    """Replicate each row to every square tile within ``halo`` of its ``x`` and ``y``, adding ``tile_x`` and ``tile_y``."""
    for k in "xy":
        first, last = (floor((col(k) + offset) / size) for offset in (-halo, halo))
        points = points.withColumn(f"tile_{k}", explode(sequence(first, last)))
    return points


def _rename_right_to_left(right: DataFrame) -> DataFrame:
    return right.withColumnsRenamed(
        {name: f"a_{name[2:]}" for name in right.columns if name.startswith("b_")}
    )


def _materialize_with_stats(
    right: DataFrame, distance: float, cell: float, payload_bytes_sql: str, cut: bool
) -> tuple[DataFrame, _ReplicatedSize, int | None]:
    """Materialize the right side with row IDs and return it with its replicated size and highest grid level."""
    right = materialize(
        _with_level(right, "b_", distance, cell).withColumn(
            "b_row", monotonically_increasing_id()
        )
    )
    split_length = max(cell, 2.0 * distance, _MIN_CELL_M)
    replication_factor = f"pow(b_span / pow({_SPAN}, b_level) + 1, 2) + {_MAX_LEVEL}"
    partition_stats = right.groupBy(spark_partition_id()).agg(
        expr(
            f"sum(({replication_factor}) * ({_ROW_BYTES} + {payload_bytes_sql})) AS bytes"
        ),
        expr("max(b_level) AS top"),
        expr(
            f"bool_or({traversal.is_long_line_sql(split_length) if cut else 'false'}) AS uncut"
        ),
    )
    total_bytes, max_bytes, max_level, has_long_lines = partition_stats.selectExpr(
        "sum(bytes)", "max(bytes)", "max(top)", "any(uncut)"
    ).first()
    if not has_long_lines:
        return right, _ReplicatedSize(total_bytes or 0, max_bytes or 0), max_level
    pieces = traversal.split_long_lines(
        right.withColumnRenamed("b_row", "b_shape").drop("b_span", "b_level"),
        split_length,
    )
    return _materialize_with_stats(pieces, distance, cell, payload_bytes_sql, cut=False)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    default = _DEFAULT_BROADCAST_BYTES if broadcast_threshold(spark) > 0 else 0
    return int(spark.conf.get(BROADCAST_SETTING, str(default)))


def _with_level(df: DataFrame, prefix: str, margin: float, cell: float) -> DataFrame:
    """Add the padded box's ``span`` in cells of the finest grid, and its grid ``level``."""
    max_extent = f"greatest({prefix}xmax - {prefix}xmin, {prefix}ymax - {prefix}ymin)"
    span = f"({max_extent} + {double(2 * margin)}) / {double(cell)}"
    level = " + ".join(f"int({span} > {_SPAN**n})" for n in range(1, _MAX_LEVEL + 1))
    return df.selectExpr("*", f"{span} AS {prefix}span", f"{level} AS {prefix}level")


def _with_cells(
    df: DataFrame, prefix: str, margin: float, cell: float, other_max_level: int
) -> DataFrame:
    """Explode to one row per cell the box covers, at its own grid level and coarser ones up to ``other_max_level``."""
    grids = ", ".join(
        f"({level}, {double(cell * _SPAN**level)})" for level in range(_MAX_LEVEL + 1)
    )
    required_grids = f"slice(array({grids}), {prefix}level + 1, greatest({other_max_level} - {prefix}level, 0) + 1)"
    df = df.selectExpr("*", f"inline({required_grids}) AS (_level, _size)")
    for k in "xy":
        low = f"{prefix}{k}min - {double(margin)}"
        high = f"{prefix}{k}max + {double(margin)}"
        df = df.selectExpr(
            "*",
            f"explode(sequence(floor(({low}) / _size), floor(({high}) / _size))) AS _{k}",
        )
    return df.selectExpr("*", f"{_cell_key_sql('_x', '_y', df, prefix)} AS _cell").drop(
        "_x", "_y"
    )


def _cell_key_sql(x: str, y: str, df: DataFrame, prefix: str) -> str:
    key = f"(shiftleft({x}, 32) + shiftleft({y}, 2) + _level)"
    return f"({key} ^ xxhash64({prefix}lane))" if f"{prefix}lane" in df.columns else key


def _once_each(joined: DataFrame, distance: float) -> DataFrame:
    """Filter to pairs within ``distance`` and deduplicate by keeping each pair only in its reference cell."""
    reference_cell = [
        f"floor(greatest(a_{k}min, b_{k}min - {double(distance)}) / _size)"
        for k in "xy"
    ]
    within_distance = f"{boxes_intersect_sql('a_', 'b_', distance)} AND {box_distance_sql('a_', 'b_')} <= {double(distance**2)}"
    in_reference_cell = f"_level = greatest(a_level, b_level) AND _cell = {_cell_key_sql(*reference_cell, joined, 'a_')}"
    if "a_lane" in joined.columns:
        # Use XOR because a plain equality would become a join key, and rows would no longer be partitioned by cell alone.
        in_reference_cell += " AND a_lane ^ b_lane = 0"
    return joined.filter(f"{within_distance} AND {in_reference_cell}").drop(
        "_level", "_size", "a_level", "b_level", "a_span", "b_span"
    )


def _estimate_join_cost(left_counts: DataFrame, right_counts: DataFrame) -> float:
    """Estimate the cost of the cell join from each side's row ``count`` per cell."""
    left = left_counts.withColumnRenamed("count", "a")
    right = right_counts.withColumnRenamed("count", "b")
    cell_counts = (
        left.selectExpr("a", "a AS b")
        if left_counts is right_counts
        else left.join(right, "_cell", "full").fillna(0)
    )
    return (
        cell_counts.selectExpr(
            f"sum(double(a) * b + {_PAIRS_PER_ROW} * (a + b))"
        ).first()[0]
        or 0.0
    )
