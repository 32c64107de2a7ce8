"""Tests that results stay correct when every task in a stage fails midway and is retried."""

import pytest
from pyspark import TaskContext

from blockreach.operators.counts import count_within
from blockreach.operators.ordering import with_row_positions
from blockreach.sources.geopackage import read_geopackages, write_geopackages
from tests.support.samples import make_sample_stops, make_sample_blocks


def fail_first_attempt(df):
    """Return the same rows, making each task fail on its first attempt after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.repartition(2).mapInArrow(yield_then_fail, df.schema)


def test_counts_are_correct_after_task_retries(spark, as_on_a_cluster):
    counts_df = count_within(
        fail_first_attempt(make_sample_blocks(spark)),
        "fid",
        {"stops": fail_first_attempt(make_sample_stops(spark))},
    )
    assert sorted(counts_df.select("fid", "stops").collect()) == [
        (1, 3),
        (2, 1),
        (3, 0),
        (4, 2),
        (5, 0),
    ]


def test_row_positions_are_correct_after_task_retries(spark, as_on_a_cluster):
    positions_df = with_row_positions(
        fail_first_attempt(spark.range(300)), ["id"]
    ).select("id", "position")
    assert sorted(positions_df.collect()) == [(n, n) for n in range(300)]


@pytest.mark.parametrize("by", ["mancodigo", None])
def test_geopackage_files_are_correct_after_task_retries(spark, tmp_path, by):
    blocks = make_sample_blocks(spark)
    write_geopackages(
        fail_first_attempt(blocks), str(tmp_path), "blocks", "fid", by, rows_per_file=1
    )
    assert [path.suffix for path in tmp_path.glob("*/**/[!._]*")] == 5 * [".gpkg"]
    loaded = read_geopackages(spark, str(tmp_path), "blocks").select(*blocks.columns)
    assert sorted(loaded.collect()) == sorted(blocks.collect())
