"""Tests for versioned output, layers, CSV files, views and keyed tables."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from blockreach.operators.layers import get_crs
from blockreach.sources import csv_table, stored
from blockreach.sources.editions import current_version_path
from blockreach.sources.keyed_table import KeyedTable, sum_by_key, keep_latest
from blockreach.sources.tables import Tables
from blockreach.sources.views import read_view
from tests.support.compare import assert_rows_equal
from tests.support.samples import make_sample_blocks, table


def test_rerun_overwrites_layer_only_on_success(spark, tmp_path):
    location = str(tmp_path / "my layer")
    blocks = make_sample_blocks(spark)
    stored.write_layer(blocks, location)
    stored.write_layer(stored.read_layer(spark, location).filter("fid <= 2"), location)
    with pytest.raises(PySparkException):
        stored.write_layer(
            blocks.repartition(2).withColumn("fid", expr("fid DIV (5 - fid)")), location
        )
    current_df = stored.read_layer(spark, location)
    assert get_crs(current_df) == 3116
    assert sorted(current_df.collect()) == sorted(blocks.collect())[:2]


def test_missing_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="master_table is missing"):
        Tables(spark, str(tmp_path)).read("master_table")
    with pytest.raises(FileNotFoundError, match="no finished table"):
        csv_table.read_master_csv(spark, str(tmp_path / "nowhere"))
    assert current_version_path(spark, str(tmp_path)) is None


def test_write_csv_rejects_existing_file_as_output_path(spark, tmp_path):
    (tmp_path / "table.csv").write_text("a\n1\n")
    with pytest.raises(ValueError, match="is a file"):
        csv_table.write_csv(spark.range(1), str(tmp_path / "table.csv"))


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    # These synthetic notes exercise CSV quoting, escaping and whitespace handling.
    rows = [
        (f"00{n}", note)
        for n, note in enumerate(
            ['say "hi", twice', "back\\", " ñ ", "a\r\nb", "#", '"']
        )
    ]
    csv_table.write_csv(
        table(spark, "code string, `a note` string", rows).coalesce(1), str(tmp_path)
    )
    (path,) = tmp_path.glob("*/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert list(map(tuple, csv.reader(file, strict=True))) == [
            ("code", "a note"),
            *rows,
        ]
    assert csv_table.read_csv(spark, str(tmp_path)).collect() == rows


def test_external_master_csv_rows_are_numbered_in_file_order(
    spark, tmp_path, as_on_a_cluster
):
    lines = [f"{99 - n:03d},{n}.0" for n in range(60)]
    (tmp_path / "table.csv").write_bytes(
        "\r\n".join(["MANCODIGO,SITP_Count", *lines, ",\r\n"]).encode()
    )
    loaded_df = csv_table.read_master_csv(spark, str(tmp_path / "table.csv"))
    assert loaded_df.columns == ["line_no", "MANCODIGO", "SITP_Count"]
    assert_rows_equal(
        loaded_df.collect(),
        [*((n, *line.split(",")) for n, line in enumerate(lines, 1)), (61, None, None)],
    )


def test_csv_parts_with_different_headers_are_unioned_by_name(spark, tmp_path):
    parts = {
        "a.csv": "line_no,mancodigo,sitp_count\n1,001,10\n",
        "b 100% ñ.csv": 'line_no,mancodigo,"no\nte",sitp_count\n2,002,hi,20\n',
        "c.csv": "SITP_COUNT,mancodigo\r\n30,003\r\n",
        "d.csv": "",
    }
    for name, text in parts.items():
        (tmp_path / name).write_bytes(text.encode())
    loaded_df = csv_table.read_master_csv(spark, str(tmp_path))
    assert loaded_df.columns == ["line_no", "mancodigo", "sitp_count", "no\nte"]
    assert sorted(loaded_df.collect()) == [
        (1, "001", "10", None),
        (2, "002", "20", "hi"),
        (2**63 - 1, "003", "30", None),
    ]


def test_empty_table_preserves_csv_header(spark, tmp_path):
    csv_table.write_csv(table(spark, "a string, b int", []), str(tmp_path))
    assert csv_table.read_csv(spark, str(tmp_path)).columns == ["a", "b"]


def test_read_view_supports_column_selection_and_limit(spark):
    spark.range(50).selectExpr("id", "id * 2 AS twice").createOrReplaceTempView("fifty")
    assert read_view(spark, "fifty").count() == 50
    assert read_view(spark, "fifty", ["twice"], limit=3).toArrow().shape == (3, 1)


def test_upsert_sums_increments_across_snapshots_and_replays(spark, tmp_path):
    sums = KeyedTable(
        spark,
        str(tmp_path),
        "key int, n bigint",
        sum_by_key("key"),
        batches_per_snapshot=2,
    )
    assert sums.read().isEmpty()
    for batch_id, amount in [
        (0, 1),
        (1, 10),
        (1, 20),
        (2, 100),
        (2, 300),
        (3, 4_000),
        (4, 50_000),
    ]:
        sums.upsert(table(spark, "n int, key int", [(amount, batch_id % 2)]), batch_id)
    assert dict(sums.read().collect()) == {0: 50_301, 1: 4_020}
    assert dict(sums.read(before=2).collect()) == {0: 1, 1: 20}
    assert dict(sums.read(matching=table(spark, "key int", [(1,)])).collect()) == {
        1: 4_020
    }
    assert len({Path(path).parent for path in sums.read().inputFiles()}) == 2
    assert sums.next_batch() == 5


def test_upsert_keeps_highest_version_regardless_of_arrival_order(spark, tmp_path):
    schema = "key int, version int, note string"
    notes = KeyedTable(spark, str(tmp_path), schema, keep_latest(["key"], "version"))
    notes.upsert(table(spark, schema, [(1, 5, "new"), (2, 1, "old")]), 0)
    notes.upsert(table(spark, schema, [(1, 4, "old"), (2, 2, None)]), 1)
    assert sorted(notes.read().collect()) == [(1, 5, "new"), (2, 2, None)]
