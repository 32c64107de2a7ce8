"""Test the queries that build and analyse the master table against brute-force proximity counts."""

import math

import pytest

from blockreach.plans import scores as plans
from tests.support.compare import assert_rows_equal, checks
from tests.support.world import group_by_key, number, compute_percentile_ranks, scores


def metrics(world, *tables):
    """Pair each block row with its count and score for each table."""
    columns = [
        column
        for table in tables
        for column in (world.code_counts(table), scores(world.code_counts(table)))
    ]
    return list(zip(world.blocks, zip(*columns)))


@checks(plans.build_master_table)
def test_builds_initial_master_table(rows, world):
    assert_rows_equal(
        rows,
        [
            (b["fid"], b["mancodigo"], *values)
            for b, values in metrics(world, "bus_stops", "parks")
        ],
    )


@checks(plans.refresh_master_table)
def test_refresh_preserves_extra_columns(rows, world):
    preserved_cols = ("school_count", "note")
    block_metrics = metrics(world, "bus_stops", "parks")
    assert_rows_equal(
        rows,
        [
            (b["fid"], b["mancodigo"], *world.stored(b, *preserved_cols), *new)
            for b, new in block_metrics
        ],
    )


@checks(plans.add_route_layer)
def test_adding_a_layer_preserves_existing_scores(rows, world):
    preserved_cols = ("sitp_score", "parques_score")
    block_metrics = metrics(world, "bus_routes")
    assert_rows_equal(
        rows,
        [
            (b["fid"], b["mancodigo"], *world.stored(b, *preserved_cols), *new)
            for b, new in block_metrics
        ],
    )


@checks(plans.best_served_blocks)
def test_best_served_blocks(rows, world):
    table = [
        (b["mancodigo"], *map(float, (*m, m[1] + m[3])))
        for b, m in metrics(world, "bus_stops", "parks")
    ]
    table.sort(key=lambda row: (-row[-1], row[0] is None, row[0] or ""))
    assert_rows_equal(rows, [(rank, *row) for rank, row in enumerate(table[:10], 1)])


@checks(plans.true_count_scores)
def test_true_counts_and_score_shifts(rows, world):
    columns = []
    for table in ("bus_stops", "parks"):
        counts = world.code_counts(table, least=0)
        shifts = [
            unpadded - padded
            for unpadded, padded in zip(
                scores(counts), scores(world.code_counts(table))
            )
        ]
        columns += [counts, scores(counts), shifts]
    assert_rows_equal(rows, zip(world.fids, *columns))


@checks(plans.scores_within_district)
def test_scores_within_district(rows, world):
    counts, expected = world.counts("bus_stops"), []
    districts = group_by_key(
        zip(world.blocks, counts, scores(counts)),
        lambda member: member[0]["district_code"],
    )
    for district, members in districts.items():
        district_scores = scores([count for _, count, _ in members])
        expected += [
            (b["fid"], district, count, score, overall)
            for (b, count, overall), score in zip(members, district_scores)
        ]
    assert_rows_equal(rows, expected)


@checks(plans.refresh_changes)
def test_refresh_preview_classifies_changes(rows, world):
    new = {
        block["mancodigo"]: values
        for block, values in metrics(world, "bus_stops")
        if block["mancodigo"] is not None
    }
    old = {
        code: (number(row["sitp_count"]), number(row["sitp_score"]))
        for code, row in world.first_rows.items()
    }
    expected = []
    for code in new | old:
        before = old.get(code, (None, None))
        after = new.get(code, (None, None))
        matched_status = "same" if before == after else "changed"
        change_type = (
            "added"
            if code not in old
            else "removed" if code not in new else matched_status
        )
        expected.append((code, change_type, before[0], after[0], before[1], after[1]))
    assert_rows_equal(rows, expected)


@checks(plans.approx_quintile_scores)
def test_approx_scores_are_within_tolerance_and_monotonic(rows, world):
    perimeters = {
        fid: shape.length if shape else 0.0
        for fid, shape in zip(world.fids, world.shapes("city_blocks"))
    }
    assert {row["fid"]: row["perimeter_m"] for row in rows} == pytest.approx(perimeters)
    for row, percentile in zip(
        rows, compute_percentile_ranks([row["perimeter_m"] for row in rows])
    ):
        assert (
            max(math.ceil(5 * (percentile - 0.005)), 1)
            <= row["score"]
            <= min(math.ceil(5 * (percentile + 0.005)), 5)
        )
    distinct = sorted({(row["perimeter_m"], row["score"]) for row in rows})
    assert len(distinct) == len(dict(distinct))
    assert [score for _, score in distinct] == sorted(score for _, score in distinct)
