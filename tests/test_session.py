"""Tests for the storage and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from blockreach import session
from blockreach.sources import files


def test_intermediates_use_shared_folder_and_cleanup_is_scoped(spark):
    retained_df = session.materialize(spark.range(3))
    with session.discarding_intermediates(spark):
        temp_files = session.materialize(retained_df.filter("id > 0")).inputFiles()
        shared_path = files.qualify_path(spark, session.shared_folder(spark))
        assert all(
            shared_path.partition(":")[2].lstrip("/") in path
            and files.exists(spark, path)
            for path in temp_files
        )
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_spread_repartitions_only_small_tables(spark):
    small_df = spark.range(1_000, numPartitions=1)
    large_df = spark.range(10**12)
    assert session.spread(small_df, "id").rdd.getNumPartitions() == session.task_slots(
        spark
    )
    assert session.spread(large_df, "id") is large_df


def test_fits_broadcast_uses_row_size_not_file_size(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    nested_expr = (
        "named_struct('lines', array_repeat(map('a', repeat('x', 1000)), 100)) AS wide"
    )
    df = session.materialize(spark.range(50).selectExpr("id", nested_expr))
    assert session.input_bytes(df) < 100_000 and not session.fits_broadcast(df)
    assert session.fits_broadcast(df.filter("id < 5"))


def test_materialize_and_clean_up_keeps_only_final_result(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.extend(
            session.run_concurrently(
                spark, *2 * [lambda: session.materialize(spark.range(3))]
            )
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    with session.discarding_intermediates(spark):
        result_df = session.materialize_and_clean_up(spark, build)
        assert result_df.count() == 6 and not any(
            files.exists(spark, df.inputFiles()[0]) for df in intermediate_dfs
        )
    assert not files.exists(spark, result_df.inputFiles()[0])
