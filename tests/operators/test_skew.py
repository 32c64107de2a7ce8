"""A hot key with a third of the rows is distributed across tasks without dropping or duplicating rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, spark_partition_id

from blockreach.operators import skew
from tests.support.samples import table

ROW_COUNT = 90_000


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skew_join_splits_hot_key(spark, as_on_a_cluster, hot_key):
    skewed_df = spark.range(ROW_COUNT).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(-1, ROW_COUNT // 2).selectExpr(
        "nullif(id, -1) AS key", "id AS name"
    )
    joined_df = skew.skew_join(
        skewed_df, lookup_df, ["key"], ["id"], rows_per_piece=1_000
    )
    is_correct = expr(f"name <=> if(key >= {ROW_COUNT // 2}, NULL, coalesce(key, -1))")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("id"), bool_and(is_correct))
        .collect()
    )
    _, sizes, id_sums, checks = zip(*partition_stats)
    assert (sum(sizes), sum(id_sums), all(checks)) == (
        ROW_COUNT,
        sum(range(ROW_COUNT)),
        True,
    )
    assert max(sizes) < ROW_COUNT / 4


def test_skew_join_avoids_shuffle_for_small_lookup_table(spark):
    df = spark.range(ROW_COUNT).selectExpr("id", "id % 3 AS key")
    joined_df = skew.skew_join(
        df,
        table(spark, "key bigint, name string", [(0, "zero")]),
        ["key"],
        ["id"],
        "inner",
    )
    assert (
        "hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert joined_df.count() == ROW_COUNT // 3


def test_collect_batches_bounds_batch_size(spark):
    skewed_df = spark.range(ROW_COUNT).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 100) AS key"
    )
    batches_df = skew.collect_batches(
        skewed_df, ["key"], col("id"), F.sum("id").alias("total"), size=500
    )
    max_size, item_count, total = batches_df.selectExpr(
        "max(size(items))", "sum(size(items))", "sum(total)"
    ).first()
    assert max_size < 650 and (item_count, total) == (ROW_COUNT, sum(range(ROW_COUNT)))


def test_repeat_rows_across_batch_boundaries(spark):
    copies = [(1, 1), (2, 65_536), (3, 65_537), (4, 200_000)]
    repeated_df = skew.repeat_rows(
        table(spark, "id int, copies bigint", copies), "copies"
    )
    assert sorted(repeated_df.groupBy("id").count().collect()) == copies
