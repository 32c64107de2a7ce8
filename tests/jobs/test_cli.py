"""End-to-end CLI tests, from stored layers to JSON output."""

import json

import pytest

from blockreach.cli import main
from blockreach.operators.layers import get_crs
from blockreach.sources.csv_table import read_csv
from blockreach.sources.geopackage import read_geopackages
from blockreach.sources.stored import (
    read_documents,
    read_layer,
    read_table,
    write_layer,
)
from tests.support.samples import make_sample_stops, make_sample_blocks, table


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write the blocks as a stored layer and as GeoPackage, and the stops as raw coordinates; return the locations."""
    layers_dir = tmp_path_factory.mktemp("layers")
    write_layer(
        make_sample_blocks(spark).withColumnRenamed("mancodigo", "MANCODIGO"),
        f"{layers_dir}/blocks",
    )
    main(["export", f"{layers_dir}/blocks", f"{layers_dir}/files", "manzanas"])
    make_sample_stops(spark).selectExpr(
        "geometry.bbox.xmin AS lon", "geometry.bbox.ymin AS lat"
    ).write.parquet(f"{layers_dir}/s")
    return {
        "blocks": f"{layers_dir}/blocks",
        "files": f"{layers_dir}/files#manzanas",
        "stops": f"{layers_dir}/s@3116",
    }


def run_cli(capsys, *args):
    capsys.readouterr()
    main(list(args))
    return json.loads(capsys.readouterr().out)


def test_refresh_then_browse_and_rank(inputs, tmp_path, capsys):
    main(
        [
            "refresh",
            inputs["files"],
            f"{tmp_path}/table",
            f"sitp={inputs['stops']}",
            "--true-counts",
        ]
    )
    page = run_cli(
        capsys,
        "browse",
        f"{tmp_path}/table",
        "--min",
        "sitp=1",
        "--limit",
        "1",
        "--offset",
        "1",
    )
    assert (page["total"], page["data"]) == (
        3,
        [{"mancodigo": "002", "sitp_count": 1, "sitp_score": 3}],
    )
    ranking = run_cli(
        capsys, "top", f"{tmp_path}/table", "--weight", "sitp=2", "-n", "2"
    )
    assert [(row["mancodigo"], row["total_score"]) for row in ranking["data"]] == [
        ("001", 10),
        ("004", 8),
    ]


def test_count_writes_csv_and_layer_with_original_geometries(spark, inputs, tmp_path):
    outputs = [f"{tmp_path}/layer", f"{tmp_path}/csv"]
    main(
        [
            "count",
            inputs["blocks"],
            inputs["stops"],
            *outputs,
            "--distance",
            "450",
            "--column",
            "near",
        ]
    )
    expected = [
        (*block, n)
        for block, n in zip(
            sorted(make_sample_blocks(spark).collect()), (2, 1, 1, 1, 1)
        )
    ]
    assert sorted(read_layer(spark, outputs[0]).collect()) == expected
    assert sorted(read_csv(spark, outputs[1]).collect()) == [
        (str(fid), code, str(n)) for fid, _, code, n in expected
    ]


def test_buffer_commands_use_custom_distance(spark, inputs, tmp_path):
    main(["buffer", inputs["blocks"], f"{tmp_path}/plain", "--distance", "550"])
    main(
        [
            "count-buffers",
            inputs["blocks"],
            inputs["stops"],
            f"{tmp_path}/counted",
            "--distance",
            "550",
        ]
    )
    buffers_df, counts_df = (
        read_layer(spark, f"{tmp_path}/{name}").sort("fid")
        for name in ("plain", "counted")
    )
    assert get_crs(buffers_df) == get_crs(counts_df) == 3116
    assert buffers_df.first().area_m2 == pytest.approx(
        100**2 + 4 * 100 * 550 + 3.14159 * 550**2, rel=1e-3
    )
    expected = [(*row, n) for row, n in zip(buffers_df.collect(), (2, 1, 1, 2, 1))]
    assert counts_df.select(*buffers_df.columns, "sitp_count").collect() == expected


def test_jobs_write_geopackage_targets(spark, inputs, tmp_path):
    main(
        [
            "count",
            inputs["files"],
            inputs["stops"],
            f"{tmp_path}/counted#manzanas",
            f"{tmp_path}/csv",
        ]
    )
    main(["buffer", inputs["stops"], f"{tmp_path}/around#buffers"])
    counts_df = read_geopackages(spark, f"{tmp_path}/counted", "manzanas")
    counts = dict(counts_df.select("mancodigo", "sitp_count").collect())
    assert counts == {"001": 3, "002": 1, "003": 1, "004": 2, "005": 1}
    assert (
        read_geopackages(spark, f"{tmp_path}/around", "buffers")
        .select("fid")
        .distinct()
        .count()
        == 8
    )


def test_scan_filters_delivered_layers(spark, inputs, tmp_path):
    main(
        [
            "deliver",
            inputs["blocks"],
            inputs["stops"],
            f"{tmp_path}/files",
            "--distance",
            "550",
        ]
    )
    scan_args = "--where", "sitp_count > 1", "--fields", "mancodigo"
    main(["scan", f"{tmp_path}/files", "manzanas", f"{tmp_path}/served", *scan_args])
    assert sorted(read_table(spark, f"{tmp_path}/served").collect()) == [
        ("001",),
        ("004",),
    ]
    assert read_geopackages(spark, f"{tmp_path}/files", "buffer_550m").columns[:2] == [
        "fid",
        "mancodigo",
    ]


def test_windows_command_selects_features_in_window(spark, inputs, tmp_path):
    main(
        [
            "windows",
            str(tmp_path),
            f"blocks={inputs['blocks']}",
            "--window",
            "1e6",
            "1e6",
            "1003050",
            "1000100",
        ]
    )
    assert sorted(read_table(spark, str(tmp_path)).collect()) == [
        (1, "blocks", 1, True),
        (1, "blocks", 2, False),
    ]


def test_count_commands_preserve_duplicate_rows_in_layer_without_fid(
    spark, inputs, tmp_path
):
    no_fid_df = make_sample_blocks(spark).drop("fid")
    write_layer(
        no_fid_df.union(no_fid_df.filter("mancodigo = '004'")), f"{tmp_path}/bare"
    )
    for command in ("count", "count-buffers"):
        main(
            [
                command,
                f"{tmp_path}/bare",
                inputs["stops"],
                f"{tmp_path}/{command}",
                "--distance",
                "550",
            ]
        )
        counts = sorted(
            read_layer(spark, f"{tmp_path}/{command}")
            .select("mancodigo", "sitp_count")
            .collect()
        )
        assert counts == [
            ("001", 2),
            ("002", 1),
            ("003", 1),
            ("004", 4),
            ("004", 4),
            ("005", 1),
        ]


def test_listing_commands_and_named_queries(spark, tmp_path, capsys):
    listings = table(
        spark,
        "listing_id string, cover_path string, created_at timestamp",
        [("a", "c", None)],
    )
    images = table(
        spark,
        "image_id bigint, listing_id string, sort_order int, image_path string",
        [(1, "a", 1, "c")],
    )
    listings.createOrReplaceTempView("feed_view")
    listings.write.parquet(f"{tmp_path}/listings.parquet")
    images.write.parquet(f"{tmp_path}/listing_images.parquet")

    feed = run_cli(
        capsys,
        "feed",
        "feed_view",
        "https://example.test/",
        "--bucket",
        "b",
        "--columns",
        "listing_id",
    )
    assert feed == {
        "items": [
            {
                "listing_id": "a",
                "cover_url": "https://example.test/storage/v1/object/public/b/c",
            }
        ]
    }
    main(
        [
            "export-feed",
            "feed_view",
            "https://example.test",
            f"{tmp_path}/items",
            "--bucket",
            "b",
        ]
    )
    exported = json.loads(read_documents(spark, f"{tmp_path}/items").first().value)
    assert exported == {**feed["items"][0], "cover_path": "c", "created_at": None}
    main(
        [
            "details",
            "feed_view",
            f"{tmp_path}/listing_images.parquet",
            "https://example.test",
            f"{tmp_path}/details",
        ]
    )
    assert read_documents(spark, f"{tmp_path}/details").count() == 1
    main(
        ["query", "listing_image_audit", str(tmp_path), "--target", f"{tmp_path}/audit"]
    )
    assert read_table(spark, f"{tmp_path}/audit").collect() == [("a", 1, 0, 0, "ok")]


def test_malformed_layer_argument_reports_error(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "blocks", "table", "stops"])
    assert "expected NAME=VALUE" in capsys.readouterr().err


def test_missing_table_reports_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["top", str(tmp_path / "nowhere")])
    assert "there is no finished table" in capsys.readouterr().err
