"""Tests for downloads, ingestion and the pages-to-ranking pipeline, using a fake service that needs no network."""

import json

import pytest

from blockreach.cli import main
from blockreach.jobs import end_to_end, ingest
from blockreach.operators.layers import get_crs
from blockreach.sources import pages
from blockreach.sources.locations import open_layer
from blockreach.sources.service import FeatureService
from blockreach.sources.stored import read_layer, read_table
from blockreach.sources.tables import Tables
from tests.support.odd_rows import box, place_in_degrees, place

URL = "https://maps.example.test/layer/0/"
GEOMETRIES = {
    "blocks": [
        *({"rings": place_in_degrees(box(3_000 * n, 0, 100, 100))} for n in range(4)),
        {"points": []},
    ],
    "stops": [dict(zip("xy", place(x, 50))) for x in (50, 500, 3_500, 3_600, 3_700)],
    "parks": [],
}


def make_fake_service(layer, broken_offsets=(), page_size=2, cap=2):
    features = [
        {
            "attributes": {"OBJECTID": n, "MANCODIGO": f"00{n}", "AREA": n / 2 or 0},
            "geometry": geometry,
        }
        for n, geometry in enumerate(GEOMETRIES[layer])
    ]

    def fake_transport(url, parameters, timeout):
        if (
            url != "https://maps.example.test/layer/0/query"
            or parameters["where"] != "ACTIVE = 1"
        ):
            return 400, ""
        if "returnCountOnly" in parameters:
            return 200, json.dumps({"count": len(features)})
        offset = int(parameters["resultOffset"])
        size = min(int(parameters["resultRecordCount"]), cap)
        return (
            (503, "busy")
            if offset in broken_offsets
            else (200, json.dumps({"features": features[offset:][:size]}))
        )

    return FeatureService(
        URL,
        where="ACTIVE = 1",
        page_size=page_size,
        connections=2,
        retry_pause_s=0,
        transport=fake_transport,
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Download all layers. One page of blocks fails on the first call, so that download has to be resumed."""
    tables = Tables(spark, str(tmp_path_factory.mktemp("downloads")))
    blocks_download = ingest.start_download(
        tables, make_fake_service("blocks"), "blocks"
    )
    with pytest.raises(ingest.IncompleteDownload, match="short"):
        ingest.finish_download(
            tables,
            make_fake_service("blocks", broken_offsets=[2]),
            blocks_download,
            attempts=2,
        )
    ingest.finish_download(tables, make_fake_service("blocks"), blocks_download)
    for layer in ("stops", "parks"):
        ingest.finish_download(
            tables,
            make_fake_service(layer),
            ingest.start_download(tables, make_fake_service(layer), layer),
        )
    return tables


def test_resumed_download_requests_only_missing_pages(tables):
    responses = (
        tables.read("layer_pages")
        .filter("download_id = 1")
        .sort("page_id")
        .select("result_offset", "http_status")
    )
    assert responses.collect() == [(0, 200), (2, 503), (4, 200), (2, 503), (2, 200)]


def test_read_features_returns_all_features_and_fields_by_default(tables):
    source_dfs = tables.read("layer_pages"), tables.read("layer_downloads")
    blocks = pages.read_features(*source_dfs, "blocks")
    assert (blocks.count(), get_crs(blocks)) == (5, 4326)
    assert blocks.selectExpr("map_keys(attributes)").distinct().collect() == [
        (["AREA", "MANCODIGO", "OBJECTID"],)
    ]
    filtered = pages.read_features(
        *source_dfs,
        "blocks",
        pages.attribute("AREA", "double") > 1,
        {"OBJECTID": "bigint"},
    )
    expected = blocks.filter("double(attributes.AREA) > 1").selectExpr(
        "*", "bigint(attributes.OBJECTID) AS OBJECTID"
    )
    assert sorted(filtered.collect()) == sorted(
        expected.select(*filtered.columns).collect()
    )


def test_download_completes_when_service_caps_page_size(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    capped_service = make_fake_service("stops", page_size=4, cap=1)
    download = ingest.start_download(tables, capped_service, "stops")
    with pytest.raises(ingest.IncompleteDownload, match="short"):
        ingest.finish_download(
            tables,
            make_fake_service("stops", [2], page_size=4, cap=1),
            download,
            attempts=1,
        )
    ingest.finish_download(tables, capped_service, download)
    responses = (
        tables.read("layer_pages")
        .sort("page_id")
        .select("result_offset", "http_status")
    )
    assert responses.collect() == [
        (0, 200),
        (4, 200),
        (1, 200),
        (2, 503),
        (3, 200),
        (2, 200),
    ]


def test_ingest_keeps_all_or_selected_attributes(spark, tables, tmp_path):
    main(["ingest", tables.folder, "stops", f"{tmp_path}/all", f"{tmp_path}/rejects"])
    stop = read_layer(spark, f"{tmp_path}/all").filter("fid = 2").first()
    assert (stop.OBJECTID, stop.MANCODIGO, stop.AREA) == (1, "001", 0.5)
    main(
        [
            "ingest",
            tables.folder,
            "stops",
            f"{tmp_path}/some#stops",
            f"{tmp_path}/rejects",
            "--fields",
            "AREA:double",
        ]
    )
    selected_df = open_layer(spark, f"{tmp_path}/some#stops").drop(
        "page_id", "feature_no", "geometry"
    )
    assert sorted(selected_df.collect()) == [(n + 1, n / 2) for n in range(5)]


def test_ingest_writes_invalid_records_to_rejects(spark, tables, tmp_path):
    for _ in range(2):
        ingest.ingest_layers(
            tables, {"blocks": f"{tmp_path}/blocks"}, f"{tmp_path}/rejects"
        )
    blocks = read_layer(spark, f"{tmp_path}/blocks")
    assert get_crs(blocks) == 3116
    assert sorted(blocks.select("fid", "mancodigo").collect()) == [
        (1, "000"),
        (2, "001"),
        (3, "002"),
        (4, "003"),
    ]
    reasons = sorted(
        row.reason for row in read_table(spark, f"{tmp_path}/rejects").collect()
    )
    assert reasons == ["http_error", "http_error", "no_geometry"]


def test_decoded_features_are_partitioned_by_layer_and_keep_attributes(
    spark, tables, tmp_path
):
    ingest.decode_layers(tables, f"{tmp_path}/features", f"{tmp_path}/rejects")
    assert {path.name for path in tmp_path.glob("features/*/layer=*")} == {
        "layer=blocks",
        "layer=stops",
    }
    stops = (
        read_layer(spark, f"{tmp_path}/features").filter("layer = 'stops'").collect()
    )
    assert sorted(json.loads(row.attributes)["OBJECTID"] for row in stops) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert [
        row.outcome for row in read_table(spark, f"{tmp_path}/rejects").collect()
    ] == ["no_geometry"]


def test_restarted_run_reuses_completed_steps(tables, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "update_master_table", raise_interrupt)
        end_to_end.rank_from_downloads(tables, str(tmp_path))
    for _ in range(2):
        ranking = end_to_end.rank_from_downloads(tables, str(tmp_path), n=2)
        assert ranking.select("mancodigo", "sitp_count", "total_score").collect() == [
            ("001", 3, 6),
            ("000", 2, 5),
        ]
    outputs = sorted(path.parent.name for path in tmp_path.glob("*/edition-*"))
    assert outputs == [
        "blocks",
        "incomplete_downloads",
        "master",
        "parks",
        "rejects",
        "stops",
    ]
