"""Batched requests return the same results as individual requests, including on high-cardinality tables."""

import math
import random

import pyarrow as pa
import pytest

from blockreach.kernels import dominance
from blockreach.operators import paging, requests
from tests.support.compare import assert_rows_equal
from tests.support.samples import table
from tests.support.world import number

MASTER_SCHEMA_TEMPLATE = (
    "line_no bigint, mancodigo string, sitp_{0} string, parques_{0} string"
)


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(4)

    def random_value():
        return rng.choice(
            [None, "s/d", "1e30", *(str(rng.randint(-6, 60) / 2) for _ in range(20))]
        )

    return [
        (3 * n, rng.choice([None, "a", "b", "c"]), random_value(), random_value())
        for n in range(300)
    ]


def test_pagination_across_multiple_chunks(spark, as_on_a_cluster, lines):
    rng = random.Random(5)
    request_log = []
    expected = []
    for request_id in range(250):
        limit, offset = rng.choice([1, 7, 40, 5_000]), rng.choice([0, 0, 15, 16, 90])
        minimums = [
            rng.choice([None, rng.randint(-5, 35), rng.randint(-5, 10)])
            for _ in range(2)
        ]
        matches = lines
        for column, minimum in enumerate(minimums, 2):
            if minimum is not None:
                matches = [
                    row
                    for row in matches
                    if number(row[column]) is not None
                    and number(row[column]) >= minimum
                ]
        page = [row[0] for row in matches[offset : offset + limit]]
        request_log.append((request_id, "browse", limit, offset, *minimums))
        expected.append(
            (
                request_id,
                True,
                len(matches),
                len(page),
                min(page, default=None),
                max(page, default=None),
            )
        )
    schema = "request_id bigint, endpoint string, page_limit int, page_offset bigint, min_sitp int, min_parques int"
    result_df = paging.answer_pages(
        table(spark, schema, request_log),
        table(spark, MASTER_SCHEMA_TEMPLATE.format("count"), lines),
        16,
        fan_out=5,
    )
    assert_rows_equal(result_df.collect(), expected)


def test_skyband_drops_only_points_dominated_by_at_least_k_others():
    rng = random.Random(6)
    points = [{"x": n // 20 / 2, "y": n % 20 / 2} for n in rng.sample(range(400), 150)]
    expected = [
        p
        for p in points
        if sum(q["x"] >= p["x"] and q["y"] >= p["y"] for q in points) <= 7
    ]
    assert dominance.skyband(pa.array([points, [], points[:3]]), 7).to_pylist() == [
        expected,
        [],
        points[:3],
    ]


def test_rankings_across_multiple_score_class_buckets(spark, as_on_a_cluster, lines):
    weights = [
        (1.0, 1.0),
        (0.0, 0.0),
        (-0.0, 2.0),
        (-1.0, 0.5),
        (1e-20, -3.0),
        (1e308, -1e308),
        (1e308, 1.0),
    ]
    valid_requests = [
        (n, "top", top_n, *pair)
        for n, (top_n, pair) in enumerate((t, w) for t in (3, 100) for w in weights)
    ]
    expected = []
    for request_id, _, top_n, *pair in valid_requests:
        scored = [
            (line, code, list(map(number, values))) for line, code, *values in lines
        ]
        totals = [
            (line, code, None if None in s else s[0] * pair[0] + s[1] * pair[1])
            for line, code, s in scored
        ]
        totals = [
            (line, code, None if total is None or math.isnan(total) else total)
            for line, code, total in totals
        ]
        totals.sort(
            key=lambda row: (
                row[2] is None,
                -(row[2] or 0),
                row[1] is None,
                row[1] or "",
                row[0],
            )
        )
        expected += [
            (request_id, rank, *row) for rank, row in enumerate(totals[:top_n], 1)
        ]
    invalid_requests = [(90, "top", 101, 1.0, 1.0), (91, "top", 5, float("nan"), None)]
    schema = (
        "request_id bigint, endpoint string, top_n int, w_sitp double, w_parques double"
    )
    validated_df = requests.validate_ranking_requests(
        table(spark, schema, valid_requests + invalid_requests)
    )

    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        "request_id", "reason"
    )
    assert dict(rejected_df.collect()) == {
        90: "length_out_of_range",
        91: "weight_not_finite",
    }
    master_df = table(spark, MASTER_SCHEMA_TEMPLATE.format("score"), lines)
    assert_rows_equal(
        requests.answer_ranking_requests(
            validated_df.filter("reason IS NULL"), master_df, 20
        ).collect(),
        expected,
    )
