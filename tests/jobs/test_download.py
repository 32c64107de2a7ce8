"""Tests for concurrent downloads and the refreshes that use them. Responses are faked, so no network is needed."""

import dataclasses
import json
from collections import Counter

import pytest

from blockreach.cli import main
from blockreach.jobs import download, ingest, master_table
from blockreach.operators.layers import get_crs
from blockreach.sources.csv_table import read_master_csv
from blockreach.sources.service import LayerQuery, LiveService, ReplayService
from blockreach.sources.stored import read_layer, read_table, write_layer
from blockreach.sources.tables import SCHEMAS, Tables
from tests.support.odd_rows import make_timestamp
from tests.support.plane import to_degrees
from tests.support.samples import ORIGIN, make_sample_blocks, table

URL = "https://maps.example.test/{}/"
STOPS = [
    {
        "attributes": {"OBJECTID": n},
        "geometry": dict(zip("xy", to_degrees([(ORIGIN + x, ORIGIN)])[0].tolist())),
    }
    for n, x in enumerate((50, 500, 3_500, 3_600, 3_700))
]


def make_fake_service(log_path, **options):
    """Build a service that serves five stops per layer and logs every request. The layer name sets the failure mode."""
    stops, log_path = STOPS, str(log_path)

    def fake_transport(url, parameters, timeout):
        layer = url.split("/")[-2]
        line = json.dumps([url, parameters], sort_keys=True) + "\n"
        with open(log_path, "a+") as log_file:
            log_file.write(line)
            log_file.seek(0)
            attempt = log_file.read().count(line)
        if "returnCountOnly" in parameters:
            should_fail = layer == "silent" or layer == "flaky" and attempt < 2
            return (
                (None, None)
                if should_fail
                else (200, json.dumps({"count": 6 if layer == "short" else 5}))
            )
        offset = int(parameters["resultOffset"])
        if offset == 2 and attempt <= {"flaky": 2, "broken": 3}.get(layer, 0):
            return [(503, "busy"), (200, '{"error": {}}'), (None, None)][attempt - 1]
        return 200, json.dumps(
            {"features": stops[offset : offset + int(parameters["resultRecordCount"])]}
        )

    return LiveService(
        connections=2, retry_pause_s=0, transport=fake_transport, **options
    )


def downloads(spark, **layers):
    queries = {
        name: LayerQuery(URL.format(mode), "TIPO = 'ñ'", "OBJECTID", 2)
        for name, mode in layers.items()
    }
    return LiveService().downloads(spark, queries)


def count_page_requests(log_path):
    requests = map(json.loads, log_path.read_text().splitlines())
    return Counter(
        (url.split("/")[-2], params["resultOffset"])
        for url, params in requests
        if "resultOffset" in params
    )


def test_downloads_succeed_or_fail_independently(spark, tmp_path):
    log_path = tmp_path / "journal"
    job_dir = str(tmp_path / "job")
    downloads_df = downloads(
        spark,
        **{mode: mode for mode in ("broken", "flaky", "short", "silent", "sound")},
    )
    report, layers = download.download_layers(
        downloads_df, make_fake_service(log_path), job_dir
    )
    outcomes = report.select(
        "layer", "expected", "attempts", "features", "outcome", "stored_features"
    )
    assert sorted(outcomes.collect()) == [
        ("broken", 5, 5, 3, "failed", 0),
        ("flaky", 5, 5, 5, "done", 5),
        ("short", 6, 3, 5, "short", 5),
        ("silent", None, 0, 0, "no_count", 0),
        ("sound", 5, 3, 5, "done", 5),
    ]
    assert layers["broken"].isEmpty() and get_crs(layers["flaky"]) == 3116
    assert sorted(layers["flaky"].select("fid", "OBJECTID").collect()) == [
        (n + 1, n) for n in range(5)
    ]

    responses = download.read_response_log(spark, f"{job_dir}/pages").collect()
    assert (
        len({row.page_id for row in responses})
        == len(responses)
        == count_page_requests(log_path).total()
        == 16
    )
    assert Counter(row.fault for row in responses) == {
        None: 11,
        "http_error": 2,
        "no_features": 2,
        "no_reply": 1,
    }
    expected_params = {
        "f": "json",
        "where": "TIPO = 'ñ'",
        "outFields": "OBJECTID",
        "orderByFields": "OBJECTID",
    }
    expected_params |= {
        "returnGeometry": "true",
        "outSR": "4326",
        "resultOffset": "4",
        "resultRecordCount": "2",
    }
    assert [f"{URL.format('sound')}query", expected_params] in map(
        json.loads, log_path.read_text().splitlines()
    )


def test_restart_skips_already_fetched_pages(spark, tmp_path):
    @dataclasses.dataclass(frozen=True, kw_only=True)
    class InterruptingService(LiveService):
        def pages(self, requests):
            if count_page_requests(log_path):
                raise KeyboardInterrupt
            return super().pages(requests)

    log_path = tmp_path / "journal"
    job_dir = str(tmp_path / "job")
    downloads_df = downloads(spark, a="sound", b="short")
    service = make_fake_service(log_path)
    with pytest.raises(KeyboardInterrupt):
        download.fetch_downloads(
            downloads_df,
            InterruptingService(requests_per_wave=2, transport=service.transport),
            job_dir,
        )
    assert 0 < len(count_page_requests(log_path)) < 6
    reports = [
        sorted(
            download.fetch_downloads(downloads_df, service, job_dir).report.collect()
        )
        for _ in range(2)
    ]
    assert reports == 2 * [[(1, "a", 5, 3, 5, "done"), (2, "b", 6, 3, 5, "short")]]
    assert list(count_page_requests(log_path).values()) == 6 * [1]
    with pytest.raises(ValueError, match="holds other downloads"):
        download.fetch_downloads(downloads(spark, a="sound"), service, job_dir)


def test_strict_refresh_leaves_table_unchanged_until_downloads_complete(
    spark, tmp_path
):
    (tmp_path / "master").mkdir()
    (tmp_path / "master" / "table.csv").write_text(
        "line_no,mancodigo,note\n1,002,kept\n"
    )
    blocks = make_sample_blocks(spark, ("002", "001", None, "002", "005")).drop("fid")
    location = str(tmp_path / "master")
    job_args = (
        blocks,
        downloads(spark, sitp="broken"),
        ["sitp"],
        make_fake_service(tmp_path / "journal"),
        location,
    )
    with pytest.raises(ingest.IncompleteDownload):
        master_table.refresh_from_service(*job_args, strict=True)
    assert read_master_csv(spark, location).collect() == [(1, "002", "kept")]

    (failed_job_dir,) = (tmp_path / "master_downloads").iterdir()
    refreshed = master_table.refresh_from_service(
        *job_args, strict=True, folder=str(failed_job_dir), attempts=4
    )
    assert sorted(refreshed.drop("sitp_score").collect()) == [
        (1, "001", None, 3),
        (2, "002", "kept", 3),
        (3, "002", "kept", 3),
        (4, "005", None, 1),
        (5, None, None, 0),
    ]


def test_saved_responses_are_replayed_only_for_matching_requests(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    body = json.dumps({"features": STOPS})
    download_rows = [
        (
            n,
            "stops",
            URL.format("stops"),
            f"ZONE = {n}",
            5,
            make_timestamp(12, 1),
            '{"count": 5}',
        )
        for n in (1, 2)
    ]
    page_rows = [
        (7, 1, 0, 200, make_timestamp(12, 1), body),
        (8, 2, 0, 200, make_timestamp(12, 1), body),
    ]
    for name, rows in (("layer_downloads", download_rows), ("layer_pages", page_rows)):
        table(spark, SCHEMAS[name], rows).write.parquet(tables.path(name))

    layer_arg = f"halts={URL.format('stops')}/"
    main(
        [
            "fetch",
            f"{tmp_path}/job",
            layer_arg,
            "--saved",
            tables.folder,
            "--where",
            "ZONE = 2",
        ]
    )
    assert read_table(spark, f"{tmp_path}/job/report").collect() == [
        (2, "halts", 5, 1, 5, "done")
    ]
    assert read_layer(spark, f"{tmp_path}/job/layers/halts").count() == 5
    write_layer(make_sample_blocks(spark), f"{tmp_path}/blocks")
    main(
        [
            "refresh-live",
            f"{tmp_path}/blocks",
            f"{tmp_path}/master",
            layer_arg,
            "--saved",
            tables.folder,
        ]
    )
    counts = [
        row.halts_count
        for row in sorted(read_master_csv(spark, f"{tmp_path}/master").collect())
    ]
    assert counts == ["4", "6", "1", "1", "1"]
    modified_df = tables.read("layer_downloads").replace("ZONE = 1", "ZONE = 3")
    report = download.fetch_downloads(
        modified_df, ReplayService(tables), f"{tmp_path}/other", attempts=1
    ).report
    assert dict(report.select("download_id", "outcome").collect()) == {
        1: "no_count",
        2: "done",
    }
