"""Tests for scores, row positions, medians and skylines on data spread across many partitions."""

import random
import statistics

import pytest
from pyspark.sql.functions import desc

from blockreach.operators import ordering, scoring
from blockreach.operators.skyline import skyline
from tests.support.compare import assert_rows_equal
from tests.support.samples import table
from tests.support.world import group_by_key, compute_percentile_ranks, scores

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

HAND_COMPUTED_CASES = {
    "on the boundaries": ([10, 20, 30, 40, 50], [1, 2, 3, 4, 5]),
    "all equal": ([7, 7, 7], [1, 1, 1]),
    "one row": ([7], [1]),
    "two rows": ([1, 2], [3, 5]),
    "ties at the top": ([1, 9, 9, 9, 9], [1, 4, 4, 4, 4]),
    "ties at the bottom": ([1, 1, 1, 1, 9], [3, 3, 3, 3, 5]),
    None: ([1, 2, 3, 4, 5, 6, 7], [1, 2, 3, 3, 4, 5, 5]),
}


@pytest.fixture(scope="module")
def measures():
    """Skewed (id, group, value) rows: one group holds most rows, and a third of the rows share one value."""
    rng = random.Random(3)
    groups = ["a", "a", "a", "b", None]
    return [
        (n, rng.choice(groups), rng.choice([0.5, rng.random(), rng.random()]))
        for n in range(900)
    ]


def test_scores_match_hand_computed_values(spark):
    expected = [
        (name, *pair)
        for name, case in HAND_COMPUTED_CASES.items()
        for pair in zip(*case)
    ]
    df = table(spark, "name string, value bigint", [row[:2] for row in expected])
    assert_rows_equal(
        scoring.score_counts(df, {"value": "score"}, by=["name"]).collect(), expected
    )
    assert scoring.score_counts(df.limit(0), {"value": "score"}).isEmpty()


@pytest.mark.parametrize("case", [*HAND_COMPUTED_CASES.values(), ([], [])], ids=str)
def test_approximate_scores_rank_ties_exactly(spark, case):
    scored = scoring.approximate_scores(
        table(spark, "value double", [(value,) for value in case[0]]), "value"
    )
    assert [row.score for row in scored.sort("value").collect()] == case[1]


def test_percentiles_of_a_group_that_spans_partitions(spark, measures):
    expected = []
    for members in group_by_key(measures, lambda row: row[1]).values():
        values = [value for *_, value in members]
        expected += [
            (*row, float(p), score)
            for row, p, score in zip(
                members, compute_percentile_ranks(values), scores(values)
            )
        ]
    df = table(spark, "id int, part string, value double", measures)
    assert_rows_equal(
        scoring.percentile_scores(df, "value", "id", by=["part"]).collect(),
        expected,
        tolerance=0,
    )


def test_medians(spark, measures):
    rows = [*measures, (-1, "odd", 1.0), (-2, "even", 1.0), (-3, "even", 4.0)]
    groups = group_by_key(rows, lambda row: row[1]).items()
    expected = [
        (key, len(members), statistics.median(value for *_, value in members))
        for key, members in groups
    ]
    result = scoring.medians(
        table(spark, "id int, part string, value double", rows), "value", ["part"]
    )
    assert_rows_equal(result.collect(), expected, tolerance=0)


def test_row_positions_are_consecutive_across_partitions_and_key_gaps(spark):
    result = ordering.with_row_positions(
        spark.range(500).selectExpr("id * id AS line"), [desc("line")]
    )
    expected = [((499 - position) ** 2, position, 500) for position in range(500)]
    assert_rows_equal(result.select("line", "position", "total").collect(), expected)


@pytest.mark.parametrize("spread", [1, 8, 60])
def test_skyline_with_anticorrelated_measures(spark, spread):
    rng, rows = random.Random(spread), []
    for n in range(400):
        b, c = rng.randrange(30), rng.randrange(spread)
        rows.append((n, rng.randrange(4) - b - c, b, c))
    non_dominated = [
        r
        for r in rows
        if not any(o[1:] != r[1:] and all(map(int.__ge__, o[1:], r[1:])) for o in rows)
    ]
    assert_rows_equal(
        skyline(
            table(spark, "id int, a int, b int, c int", rows), "id", "a", "b", "c"
        ).collect(),
        non_dominated,
    )
