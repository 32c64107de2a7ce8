"""Tests for building and refreshing the master table, using five blocks whose results can be verified by hand."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from blockreach.jobs import master_table
from blockreach.jobs.master_table import conflicts_location, update_master_table
from blockreach.operators.master import refresh_scores
from blockreach.sources.csv_table import read_master_csv
from blockreach.sources.stored import read_table
from tests.support.samples import (
    make_sample_stops,
    make_sample_blocks,
    make_sample_parks,
)

MANUALLY_EDITED_CSV = 'MANCODIGO,SITP_Count,SITP_Score,field.note\n002,9,9,"first, kept"\n002,9,9,second\n999,9,9,gone\n'


@pytest.fixture
def layers(spark):
    return {"sitp": make_sample_stops(spark), "parques": make_sample_parks(spark)}


def test_initial_build_clamps_counts_to_at_least_one(spark, layers, tmp_path):
    master_df = update_master_table(
        make_sample_blocks(spark), layers, str(tmp_path / "master")
    )
    assert master_df.columns == [
        "line_no",
        "mancodigo",
        "sitp_count",
        "sitp_score",
        "parques_count",
        "parques_score",
    ]
    assert sorted(master_df.collect()) == [
        (1, "001", 3, 5, 1, 3),
        (2, "002", 1, 2, 1, 3),
        (3, "003", 1, 2, 1, 3),
        (4, "004", 2, 4, 1, 3),
        (5, "005", 1, 2, 2, 5),
    ]


@pytest.mark.parametrize(
    ("at_least_one", "counts"), [(True, [4, 1, 4, 0, 1]), (False, [3, 1, 3, 0, 0])]
)
def test_duplicate_codes_share_count_and_null_codes_count_zero(
    spark, at_least_one, counts
):
    blocks = make_sample_blocks(spark, codes=(1, 2, 1, None, 5))
    rows = sorted(
        refresh_scores(
            blocks, {"sitp": make_sample_stops(spark)}, at_least_one=at_least_one
        ).collect()
    )
    assert [(row.mancodigo, row.sitp_count) for row in rows] == list(
        zip(["1", "2", "1", None, "5"], counts)
    )


def test_refresh_preserves_other_columns_and_is_atomic_and_idempotent(
    spark, layers, tmp_path, monkeypatch
):
    (tmp_path / "master").mkdir()
    (tmp_path / "master" / "table.csv").write_text(MANUALLY_EDITED_CSV)
    location = str(tmp_path / "master")
    blocks = make_sample_blocks(spark)
    stops = {"sitp": layers["sitp"]}
    original_rows = sorted(read_master_csv(spark, location).collect())

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        failing_df = spark.range(9, numPartitions=3).withColumn(
            "id", expr("id DIV (8 - id)")
        )
        patch.setattr(master_table, "scores_from_counts", lambda *_: failing_df)
        update_master_table(blocks, stops, location)
    assert sorted(read_master_csv(spark, location).collect()) == original_rows

    refreshed = update_master_table(blocks, stops, location)
    assert refreshed.columns == [
        "line_no",
        "mancodigo",
        "field.note",
        "sitp_count",
        "sitp_score",
    ]
    assert sorted(refreshed.collect())[:2] == [
        (1, "001", None, 3, 5),
        (2, "002", "first, kept", 1, 2),
    ]
    assert read_table(spark, conflicts_location(location)).collect() == [("002", 2, 1)]

    with_parks, rerun = (
        update_master_table(blocks, {"parques": layers["parques"]}, location)
        for _ in range(2)
    )
    assert (
        with_parks.columns
        == rerun.columns
        == [*refreshed.columns, "parques_count", "parques_score"]
    )
    assert sorted(with_parks.collect()) == sorted(rerun.collect())


def test_rejects_invalid_block_layers_before_writing(spark, layers, tmp_path):
    with pytest.raises(ValueError, match="no column mancodigo"):
        update_master_table(
            make_sample_blocks(spark).drop("mancodigo"),
            layers,
            str(tmp_path / "master"),
        )
    with pytest.raises(ValueError, match="no CRS"):
        update_master_table(
            make_sample_blocks(spark).withMetadata("geometry", {}),
            layers,
            str(tmp_path / "master"),
        )
    assert not list(tmp_path.iterdir())
