"""Tests for source mixing: target redistribution, exponentially tilted sampling rates and copy count rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest

from blockreach.llm import mixing, queries
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_original_rows,
)

WEIGHTS = {
    "web": 2.0,
    "books": 3.0,
    "news": 2.0,
    "forum": 0.4,
    "tiny": 5.0,
    None: 0.1,
    "blank": 1.0,
    "absent": 9.0,
}


def reference_targets(sizes, weights):
    targets, uncapped = {}, {source for source in sizes if weights.get(source)}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return (
                dict.fromkeys(sizes, 0)
                | targets
                | {source: scale * weights[source] for source in uncapped}
            )
        targets, uncapped = (
            targets | {source: 3 * sizes[source] for source in capped},
            uncapped - capped,
        )


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    sources = (
        ["web"] * 400
        + ["news"] * 130
        + ["forum"] * 60
        + ["tiny", "unweighted"] * 3
        + [None] * 20
    )
    rows = [
        (n, generate_text(rng, int(rng.lognormvariate(4, 1)) + 1), "aa", source)
        for n, source in enumerate(sources)
    ]
    return [*rows, (800, "", "aa", "blank"), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def planned(spark, corpus):
    sized_df = mixing.with_document_sizes(documents(spark, corpus))
    rows_by_source = defaultdict(list)
    for row in mixing.with_copy_counts(
        sized_df, mixing.plan_source_mix(sized_df, make_weights_df(spark, WEIGHTS))
    ).collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_targets_are_capped_and_excess_is_redistributed(corpus, planned):
    sizes = {source: sum(row.size for row in rows) for source, rows in planned.items()}
    assert sum(map(len, planned.values())) == len(corpus)
    assert {source: rows[0].source_size for source, rows in planned.items()} == sizes
    assert {
        source: rows[0].target for source, rows in planned.items()
    } == pytest.approx(reference_targets(sizes, WEIGHTS))
    assert [
        row.copies
        for source in ("tiny", "unweighted", "blank")
        for row in planned[source]
    ] == [3] * 3 + [0] * 4


def test_sampling_rates_meet_targets_with_one_tilt_per_source(planned):
    assert {row.rate == 3 for row in planned["news"]} == {True, False}
    for rows in planned.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-5
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_round_rates_and_stay_within_half_a_document_of_target(planned):
    for rows in planned.values():
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_mix_is_independent_of_partitioning(spark, corpus, planned):
    mixed_df = mixing.mix_sources(
        documents(spark, corpus[::-1]).repartition(5), make_weights_df(spark, WEIGHTS)
    )
    expected = [
        row.row[:4]
        for rows in planned.values()
        for row in rows
        for _ in range(row.copies)
    ]
    assert Counter(collect_original_rows(mixed_df)) == Counter(sort_rows(expected))


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(1, "a", None, source) for source in ("b", None, "é", "B", "a10", "a2", "b")],
    )
    assert dict(queries.assign_round_robin_weights(docs_df).collect()) == {
        "B": 5,
        "a10": 2,
        "a2": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_original_rows(
            mixing.mix_sources(documents(spark, []), make_weights_df(spark, WEIGHTS))
        )
        == []
    )
