"""Tests for physical plan properties that determine how the jobs scale to large tables."""

import re

import pytest

from blockreach.operators import master
from blockreach.operators.buffers import buffer
from blockreach.operators.counts import build_indicator_layer, sum_weights_within
from blockreach.operators.layers import reproject
from blockreach.operators.spatial_join import distance_join, sum_by_radius
from blockreach.session import materialize
from tests.support.samples import make_sample_blocks, make_sample_parks, table

# The JVM does not JIT-compile methods above this bytecode size, so they run about ten times slower.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture(scope="module")
def blocks(spark):
    return materialize(make_sample_blocks(spark))


@pytest.fixture(scope="module")
def parks(spark):
    return build_indicator_layer({"parks": make_sample_parks(spark)})


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df)
        )
    ]


def test_small_layer_is_counted_in_jvm_without_shuffling_blocks(blocks, parks):
    plan = get_executed_plan(sum_weights_within(blocks, "fid", parks, ["parks"], 800))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    assert shuffle_inputs == ["HashAggregate", "HashAggregate"]
    assert not re.search("Python|NestedLoop|Cartesian|mancodigo", plan)


def test_large_layer_join_shuffles_inputs_once_and_does_not_shuffle_output(
    blocks, parks, as_on_a_cluster
):
    pairs = distance_join(blocks, parks, 800)
    assert [keys for keys in get_shuffle_keys(pairs) if keys != "_cell"] == 2 * [
        "_cell, _salt"
    ]
    assert "SortMergeJoin" in get_executed_plan(pairs)


def test_edge_predicate_codegen_stays_below_huge_method_limit(
    blocks, parks, as_on_a_cluster
):
    for joined in (
        distance_join(blocks, parks, 800),
        sum_by_radius(blocks, parks, range(5), ["fid"], ["parks"]),
    ):
        joined.collect()
        stages = joined._jdf.queryExecution().debug().codegenToSeq()
        assert (
            max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
            < HUGE_METHOD_LIMIT
        )


def test_reproject_and_buffer_do_not_shuffle(blocks):
    plan = get_executed_plan(buffer(reproject(blocks, 4326), 800, area="area_m2"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_ranking_and_pagination_use_top_k_with_column_pruning(spark):
    schema = "line_no bigint, mancodigo string, sitp_score string, note string"
    df = materialize(table(spark, schema, [(1, "001", "5", "long text")]))
    ranking_plan = get_executed_plan(master.rank_blocks(df, {"sitp": 1}))
    page_plan = get_executed_plan(master.paginate(df, 5, 10))
    assert "TakeOrderedAndProject" in ranking_plan and "note" not in ranking_plan
    assert "TakeOrderedAndProject" in page_plan and "rangepartitioning" not in page_plan
