"""Tests for the ML models: degenerate input, row order independence and data leakage."""

import random

import pytest
from pyspark.sql.functions import col, expr

from blockreach.operators import models
from tests.support.compare import assert_rows_equal
from tests.support.samples import table

LISTINGS_SCHEMA = "listing_id int, old boolean, offer string, price double, area_m2 double, lon double, lat double, stops int"


def test_clusters_do_not_depend_on_row_order(spark):
    rng = random.Random(6)
    profiles = table(
        spark,
        "id int, a int, b int",
        [(n, rng.randrange(50), rng.randrange(9) ** 3) for n in range(600)],
    )
    results = [
        models.cluster_profiles(df, "id", ["a", "b"], 5)
        for df in (profiles, profiles.repartition(7))
    ]
    first, second = (
        dict(result.select("id", "cluster").collect()) for result in results
    )
    assert first == second and set(first.values()) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize(
    ("values", "clusters"), [([], []), ([4, 4], [1, 1]), ([9, 0, 9], [2, 1, 2])]
)
def test_fewer_profiles_than_clusters(spark, values, clusters):
    df = table(
        spark, "id int, a int, b int", [(n, value, 1) for n, value in enumerate(values)]
    )
    assert [
        row.cluster
        for row in models.cluster_profiles(df, "id", ["a", "b"], 5).sort("id").collect()
    ] == clusters


def test_regression_is_fitted_only_when_solution_is_unique(spark):
    points = {
        "free": [(1, 1), (2, 1), (1, 3), (4, 4)],
        "in line": [(1, 2), (2, 4), (4, 8)],
        "level": [(3, 1), (3, 2)],
    }
    df = table(
        spark,
        "name string, a double, b double",
        [(name, *pair) for name in points for pair in points[name]],
    )
    expected = [
        ("free", 4, 5.0, 2.0, -1.0, 0.0),
        ("in line", 3, *4 * [None]),
        ("level", 2, *4 * [None]),
    ]
    assert_rows_equal(
        models.fit_grouped_regressions(
            df, "name", expr("5 + 2 * a - b"), "a", "b"
        ).collect(),
        expected,
    )


def collect_predictions(spark, rows):
    predictions = models.predict_prices(
        table(spark, LISTINGS_SCHEMA, rows), col("old"), ["stops"]
    )
    return dict(predictions.select("listing_id", "predicted_price").collect())


def test_holdout_prices_do_not_leak_into_predictions(spark):
    def make_listings(holdout_price):
        prices = [
            1e4 * 50 * (1 + n % 7) ** 0.3 if n < 140 else holdout_price
            for n in range(147)
        ]
        return [
            (n, n < 140, "rent", price, 50.0, -74.0, 4.0, n % 7)
            for n, price in enumerate(prices)
        ]

    baseline = collect_predictions(spark, make_listings(None))
    assert baseline == pytest.approx(collect_predictions(spark, make_listings(9e9)))
    assert baseline == pytest.approx(
        {n: 1e4 * 50 * (1 + n % 7) ** 0.3 for n in range(140, 147)}, rel=0.02
    )


@pytest.mark.parametrize(
    ("price", "expected"), [(None, None), (500.0, pytest.approx(1_000.0))]
)
def test_predict_prices_handles_empty_or_single_row_training_set(
    spark, price, expected
):
    rows = [
        (1, True, "rent", price, 50.0, -74.0, 4.0, 1),
        (2, False, "sale", 7.0, 100.0, -75.0, 5.0, 9),
    ]
    assert collect_predictions(spark, rows) == {2: expected}
