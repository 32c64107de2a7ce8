"""Tests for as-of joins on a versioned layer, checked against a snapshot rebuilt for each site."""

import datetime
import random

from blockreach.operators import history
from blockreach.operators.layers import point_layer
from tests.support.samples import as_shape, layer, make_random_shapes, table

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
# Epoch microseconds: consecutive values, both sides of the epoch and of period boundaries, and values centuries apart.
INSTANTS = [
    -(10**16),
    -17,
    -16,
    -1,
    0,
    1,
    15,
    16,
    255,
    256,
    16**9 - 1,
    16**9,
    16**9 + 1,
    10**15,
    10**17,
]


def at(micros):
    return None if micros is None else EPOCH + datetime.timedelta(microseconds=micros)


def test_changes_since_uses_snapshot_as_of_each_site_timestamp(spark, as_on_a_cluster):
    rng = random.Random(8)
    sites = make_random_shapes(3, 60)
    places = make_random_shapes(4, 25)
    timestamps = [rng.choice([None, *INSTANTS]) for _ in sites]
    events = [
        (
            feature,
            micros,
            rng.choice([None, feature % 25 + 1, feature % 25 + 1, rng.randint(1, 25)]),
        )
        for feature in range(40)
        for micros in [None, *sorted(rng.sample(INSTANTS, feature % 7))][feature % 2 :]
    ]
    shapes = list(enumerate(map(as_shape, places), 1))
    nearby_places = [
        {n for n, shape in shapes if site.distance(shape) <= 333}
        for site in map(as_shape, sites)
    ]
    expected = []
    for site, (as_of, in_range) in enumerate(zip(timestamps, nearby_places), 1):
        past_events = [
            event
            for event in events
            if as_of is not None and (event[1] is None or event[1] <= as_of)
        ]
        snapshots = (
            {feature: place for feature, _, place in log}
            for log in (past_events, events if as_of is not None else [])
        )
        previous, current = (
            {feature for feature, place in snapshot.items() if place in in_range}
            for snapshot in snapshots
        )
        expected.append(
            (
                site,
                len(previous),
                len(current),
                len(previous - current),
                len(current - previous),
            )
        )

    changes = table(
        spark,
        "feature int, since timestamp, place bigint",
        [(f, at(t), p) for f, t, p in events],
    )
    versions = history.with_validity(changes, "feature", "since").join(
        layer(spark, "place", places), "place"
    )
    timestamps_df = table(
        spark, "site bigint, at timestamp", enumerate(map(at, timestamps), 1)
    )
    sites_df = layer(spark, "site", sites).join(timestamps_df, "site")
    assert (
        sorted(
            history.changes_since(
                sites_df, "site", "at", versions, "feature", 333
            ).collect()
        )
        == expected
    )
    assert min(sum(row[column] > 0 for row in expected) for column in range(1, 5)) > 10


def test_join_keys_limit_candidate_versions_of_frequently_updated_feature(
    spark, monkeypatch
):
    def make_coincident_points(num_rows, *columns):
        return point_layer(
            spark.range(num_rows).selectExpr("1e6 AS x", *columns), "x", "x", 3116
        ).drop("x")

    validity_exprs = (
        "timestamp_seconds(1000 * id) AS valid_from",
        "timestamp_seconds(1000 * id + 1000) AS valid_to",
    )
    versions = make_coincident_points(20_000, *validity_exprs, "1L AS met")
    sites = make_coincident_points(
        500, "id AS site", "timestamp_seconds(39999 * id) AS at"
    )
    # Disable the exact validity predicate to count every candidate that matches on the join keys.
    monkeypatch.setattr(history, "_IS_VALID", "true")
    candidate_counts = [
        row.met
        for row in history.sum_as_of(
            sites, "at", versions, 10, ["site"], ["met"]
        ).collect()
    ]
    assert len(candidate_counts) == 500 and max(candidate_counts) < 20
