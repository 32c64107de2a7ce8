"""Tests for service pages with unusual but well-formed JSON. The response bodies are synthetic."""

import json

import pytest

from blockreach.plans import downloads, updates
from blockreach.sources import pages
from blockreach.sources.tables import SCHEMAS, Tables
from tests.support.odd_rows import make_timestamp
from tests.support.samples import table

POINT_GEOMETRY = '"geometry": {"x": -74.1, "y": 4.6}'
FIRST_FEATURE = f'{{"attributes": {{"OBJECTID": 7, "OBJECTID": 1, "LONG": 12345678901234567890, "ROUND": 1.0}}, {POINT_GEOMETRY}}}'
SECOND_FEATURE = f'{{"attributes": {{"OBJECTID": "2", "LONG": 3}}, {POINT_GEOMETRY}}}'
EDGE_CASE_PAGE = f'{{"features": [{FIRST_FEATURE}, {SECOND_FEATURE}]}}'
WIDE_PAGE = json.dumps(
    {"features": [{"attributes": {f"F{n}": n for n in range(2_500)}}]}
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = Tables(spark, str(tmp_path_factory.mktemp("pages")))
    download_rows = [
        (n, layer, "url", "1=1", 5, make_timestamp(12, 1), '{"count":2}')
        for n, layer in enumerate(["stops", "parks"])
    ]
    page_rows = [
        (n, n, 0, 200, make_timestamp(12, 1), body)
        for n, body in enumerate([EDGE_CASE_PAGE, WIDE_PAGE])
    ]
    for name, rows in (("layer_downloads", download_rows), ("layer_pages", page_rows)):
        table(spark, SCHEMAS[name], rows).write.parquet(tables.path(name))
    return tables.folder


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


def test_duplicate_json_keys_are_accepted_with_default_session_config(
    plain_session, folder
):
    assert (
        downloads.audit_downloads(plain_session, folder)
        .filter("layer = 'stops'")
        .first()
        .verdict
        == "complete"
    )


def test_streaming_ingest_reads_same_ids_as_audit(plain_session, folder):
    assert sorted(
        row.objectid
        for row in updates.stream_page_ingest(plain_session, folder).collect()
    ) == [1, 2]


def test_infers_bigint_only_for_integer_literals(plain_session, folder):
    inferred_df = downloads.infer_attribute_schema(plain_session, folder).filter(
        "layer = 'stops'"
    )
    expected = {"OBJECTID": "string", "LONG": "bigint", "ROUND": "double"}
    assert (
        dict(inferred_df.select("attribute_name", "value_type").collect()) == expected
    )


def test_read_features_does_not_limit_attribute_count(spark, folder):
    parks = pages.read_features(
        *map(Tables(spark, folder).read, ("layer_pages", "layer_downloads")), "parks"
    )
    assert parks.selectExpr(
        "size(attributes)", "int(attributes['F2499'])"
    ).collect() == [(2_500, 2_499)]
