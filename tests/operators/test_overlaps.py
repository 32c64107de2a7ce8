"""Tests for polygon overlap detection: table scans, materialized intermediates and edge-case rows."""

import itertools

import pytest
from pyspark.sql.functions import expr

from blockreach.operators import grid, overlaps, skew
from blockreach.session import materialize
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import box
from tests.support.samples import layer, polygon

# Parallel diagonal strips: all their bounding boxes overlap, but the polygons are disjoint.
STRIPS = [
    polygon([[3 * n, 0], [3 * n + 100, 100], [3 * n + 102, 100], [3 * n + 2, 0]])
    for n in range(20)
]


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrames that overlap detection materializes, with their original query plans."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(overlaps, "materialize", materialize_spy)
    monkeypatch.setattr(grid, "materialize", materialize_spy)
    return captured_dfs


def count_table_scans(columns, df):
    """Count the scans in the optimized plan whose schema includes all the given columns."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        columns <= set(leaves.apply(n).schema().fieldNames())
        for n in range(leaves.size())
    )


def test_input_is_scanned_once_for_geometries_and_once_for_attributes(
    spark, as_on_a_cluster, steps
):
    result = overlaps.find_overlaps(layer(spark, "id", [*STRIPS, STRIPS[0]]), "id", 1.0)
    assert_rows_equal(
        result.select("first.id", "second.id", "overlap_m2").collect(), [(1, 21, 200.0)]
    )
    assert sum(count_table_scans({"row", "parts"}, df) for df in [*steps, result]) == 2


def test_candidates_are_evaluated_once_and_materialized_only_if_overlapping(
    spark, as_on_a_cluster, steps
):
    overlaps.find_overlaps(layer(spark, "id", [*STRIPS, STRIPS[0]]), "id", 1.0)
    overlaps_df = next(df for df in steps if "overlap_m2" in df.columns)
    assert (
        overlaps_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert overlaps_df.count() == 1


def test_self_join_reuses_areas_cell_counts_scan_and_shuffle_for_both_sides(
    spark, as_on_a_cluster, settings, steps
):
    settings({"spark.sql.adaptive.enabled": "false"})
    overlaps.find_overlaps(layer(spark, "id", STRIPS), "id", 1.0)
    (shapes,) = [df for df in steps if any("area" in name for name in df.columns)]
    assert (
        shapes._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert sum("_cell" in df.columns for df in steps) == 1
    overlaps_df = next(df for df in steps if "overlap_m2" in df.columns)
    plan = overlaps_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert sum("FileScan" in line and "parts" in line for line in plan) == 1
    assert sum("ReusedExchange" in line and "parts" in line for line in plan) == 1


@pytest.mark.parametrize(
    ("broadcast_bytes", "rows_per_piece"),
    [("0", 1_000), ("0", 2), ("1000000000", 1_000)],
)
def test_each_pair_is_returned_once_for_any_shape_size_and_join_strategy(
    spark, settings, monkeypatch, broadcast_bytes, rows_per_piece
):
    settings({grid.BROADCAST_SETTING: broadcast_bytes})
    monkeypatch.setattr(grid, "_ROWS_PER_CELL_PIECE", rows_per_piece)
    sides = [10, 20, 600, 9_000, 20_000, 300_000]
    nested_squares = layer(
        spark, "id", [polygon(box(-side / 2, -side / 2, side, side)) for side in sides]
    )
    result = overlaps.find_overlaps(nested_squares, "id", 1.0).select(
        "first.id", "second.id", "overlap_m2"
    )
    expected = [
        (a, b, sides[a - 1] ** 2.0)
        for a, b in itertools.combinations(range(1, len(sides) + 1), 2)
    ]
    assert_rows_equal(result.collect(), expected)


def test_duplicate_geometries_are_salted_across_tasks(
    spark, as_on_a_cluster, monkeypatch
):
    original_hot_keys, salt_counts = skew.hot_keys, []

    def hot_keys_with_low_threshold(loads, _, limit):
        hot_keys_df = original_hot_keys(loads, 10, limit)
        salt_counts.append([row._pieces for row in hot_keys_df.collect()])
        return hot_keys_df

    monkeypatch.setattr(skew, "hot_keys", hot_keys_with_low_threshold)
    shapes = layer(
        spark, "id", [*30 * [polygon(box(0, 0, 10, 10))], polygon(box(5, 0, 10, 10))]
    )
    result = overlaps.find_overlaps(shapes, "id", 1.0).select(
        "first.id", "second.id", "overlap_m2"
    )
    expected = [
        (a, b, 50.0 if b == 31 else 100.0)
        for a, b in itertools.combinations(range(1, 32), 2)
    ]
    assert_rows_equal(result.collect(), expected)
    assert salt_counts and all(counts == [3] for counts in salt_counts)


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_null_and_duplicate_keys_pair_only_across_distinct_geometries(
    spark, settings, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    square = polygon(box(0, 0, 10, 10))
    shifted = polygon(box(5, 0, 10, 10))
    flat = polygon(box(0, 0, 10, 0))
    shapes = layer(
        spark,
        "n",
        [
            square,
            square,
            square,
            shifted,
            flat,
            flat,
            polygon(),
            polygon(box(9e6, 0, 9, 9)),
        ],
    )
    shapes = shapes.withColumn(
        "id", expr("CASE WHEN n IN (1, 2, 4) THEN 7 WHEN n != 3 THEN n END")
    )
    result = overlaps.find_overlaps(shapes, "id", 1.0)
    unordered = result.selectExpr(
        "least(first.n, second.n)",
        "greatest(first.n, second.n)",
        "overlap_m2",
        "smaller_m2",
    )
    assert_rows_equal(unordered.collect(), [(n, 4, 50.0, 100.0) for n in (1, 2, 3)])


@pytest.mark.parametrize("samples", [[], STRIPS[:2]])
def test_layer_without_overlaps_returns_no_rows(spark, samples):
    result = overlaps.find_overlaps(layer(spark, "id", samples), "id", 1.0)
    assert (result.columns, result.collect()) == (
        ["first", "second", "overlap_m2", "smaller_m2"],
        [],
    )
