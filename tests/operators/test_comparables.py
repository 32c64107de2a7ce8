"""Tests that k-nearest-neighbour search among points of the same kind matches a brute-force distance sort."""

from collections import Counter

import numpy as np
import pytest

from blockreach.operators import comparables
from blockreach.operators.comparables import with_neighbours
from blockreach.operators.layers import point_layer
from blockreach.session import materialize
from tests.support.samples import ORIGIN, table

# Points 200 m apart: each has dozens of others within the search radius, and none lies in a dense cell.
GRID_POINTS = [(n, "rent", 200 * (n % 20), 200 * (n // 20)) for n in range(400)]


def find_neighbours(spark, points, k):
    """Find the k nearest neighbours of (id, kind, x, y) points, with x and y in metres east and north of ORIGIN."""
    rows = [
        (key, kind, None if x is None else ORIGIN + x, ORIGIN + y)
        for key, kind, x, y in points
    ]
    layer = point_layer(
        table(spark, "id bigint, kind string, east double, north double", rows),
        "east",
        "north",
        3116,
    )
    return with_neighbours(layer, "id", "kind", [], k, 800)


def shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    records_written = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return records_written


def test_neighbours_match_brute_force_for_coincident_dense_and_sparse_points(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(9)
    scattered = [
        rng.integers(-extent, extent, (count, 2))
        for extent, count in ((12, 500), (300, 200), (3_000, 150))
    ]
    coords = 1e6 + np.concatenate(
        [np.full((400, 2), 40), *scattered, [[9_000, 0], [9_480, 640], [9_000, -801]]]
    )
    kinds = np.append(rng.integers(0, 2, len(coords) - 3), [0, 0, 0])
    ids = rng.permutation(len(coords))
    points_df = table(
        spark,
        "id bigint, kind bigint, east double, north double",
        zip(ids, kinds, *coords.T),
    )
    result_df = with_neighbours(
        point_layer(points_df, "east", "north", 3116), "id", "kind", [], 6, 800
    )

    expected = {}
    for point_id, kind, point in zip(ids, kinds, coords):
        squared_distances = ((coords - point) ** 2).sum(axis=1)
        eligible = (kinds == kind) & (ids != point_id) & (squared_distances <= 800**2)
        expected[point_id] = [
            neighbour_id
            for _, neighbour_id in sorted(
                zip(squared_distances[eligible], ids[eligible])
            )[:6]
        ]
    assert dict(result_df.select("id", "neighbours.id").collect()) == expected


def test_sparse_points_do_not_shuffle_pairs_or_replicate_to_finer_grids(
    spark, as_on_a_cluster, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    intermediate_dfs = []

    def materialize_spy(df):
        intermediate_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(comparables, "materialize", materialize_spy)
    coincident_points = [(1_000 + n, "rent", -9_000, 0) for n in range(7)]
    result_df = find_neighbours(spark, GRID_POINTS + coincident_points, 6)
    # Each point is shuffled for the cell count, the density lookup and the search, and to the four tiles within its radius.
    assert sum(map(shuffled_rows, [*intermediate_dfs, result_df])) < 8 * len(
        GRID_POINTS
    )


def test_finds_neighbours_in_split_tiles_and_at_dense_cell_boundaries(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(comparables, "ROWS_PER_PIECE", 20)
    coords = np.random.default_rng(4).integers(0, 1_500, (200, 2))
    coords = np.concatenate([coords, coords[:30], coords[:10], coords[:5], coords[:5]])
    result_df = find_neighbours(
        spark, [(n, "rent", x, y) for n, (x, y) in enumerate(coords.tolist())], 3
    )

    expected = []
    for point_id, point in enumerate(coords):
        nearest_ids = np.argsort(((coords - point) ** 2).sum(axis=1), kind="stable")
        expected.append((point_id, nearest_ids[nearest_ids != point_id][:3].tolist()))
    assert (
        sorted(map(tuple, result_df.select("id", "neighbours.id").collect()))
        == expected
    )


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_handles_null_kinds_null_or_duplicate_keys_and_missing_coordinates(
    spark, settings, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    null_kind_rows = [
        (1, None, 0, 0),
        (2, None, 500, 0),
        *[(n, None, 5_000, 0) for n in (3, 4, 5, 6)],
    ]
    duplicate_key_rows = [
        (7, "rent", 0, 0),
        (7, "rent", 0, 0),
        (8, "rent", 500, 0),
        (7, "rent", 5_000, 0),
    ]
    null_key_or_coord_rows = [
        (None, "sale", 0, 0),
        (9, "sale", 300, 0),
        (10, "sale", 600, 0),
        (11, "sale", None, 0),
    ]
    result_df = find_neighbours(
        spark, null_kind_rows + duplicate_key_rows + null_key_or_coord_rows, 2
    ).select("id", "neighbours.id")
    expected = [
        (1, (2,)),
        (2, (1,)),
        (3, (4, 5)),
        (4, (3, 5)),
        (5, (3, 4)),
        (6, (3, 4)),
    ]
    expected += [
        (7, (8,)),
        (7, (8,)),
        (8, (7, 7)),
        (7, ()),
        (None, ()),
        (9, (10,)),
        (10, (9,)),
    ]
    assert Counter((key, tuple(ids)) for key, ids in result_df.collect()) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    result_df = find_neighbours(spark, [], 2)
    assert (result_df.columns, result_df.collect()) == (
        ["id", "kind", "east", "north", "neighbours"],
        [],
    )
