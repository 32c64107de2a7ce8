"""Tests for the JSON responses served to a front end."""

import datetime
import json

import pytest

from blockreach.functions.urls import ImageStore
from blockreach.jobs import serving
from blockreach.sources.stored import read_documents
from tests.support.samples import table

STORE = ImageStore("https://example.test", "b")
PREFIX = "https://example.test/storage/v1/object/public/b/"


@pytest.fixture
def master(spark):
    rows = [
        (30, "004", "2", "4", None),
        (10, "001", "3.0", "5", "x"),
        (20, "002", "s/d", "", None),
    ]
    return table(
        spark,
        "line_no bigint, MANCODIGO string, SITP_Count string, SITP_Score string, note string",
        rows,
    )


@pytest.fixture
def listings(spark):
    created_at = datetime.datetime(2025, 1, 2, 12, 0, 0, 5, datetime.UTC)
    rows = [("aa", None, None), ("bb", "c.jpg", created_at)]
    return table(
        spark, "listing_id string, cover_path string, created_at timestamp", rows
    )


def test_browse_ignores_minimums_that_are_unset_or_have_no_column(master):
    page = json.loads(
        serving.browse(
            master, {"sitp": 2, "parques": 99, "rutas": None}, limit=1, offset=1
        ).json()
    )
    expected_row = {"MANCODIGO": "004", "SITP_Count": 2, "SITP_Score": 4, "note": None}
    assert page == {"total": 2, "limit": 1, "offset": 1, "data": [expected_row]}


@pytest.mark.parametrize("offset", [3, 2**40])
def test_browse_returns_total_when_offset_is_out_of_range(master, offset):
    page = json.loads(serving.browse(master, {}, offset=offset).json())
    assert page == {"total": 3, "limit": 200, "offset": offset, "data": []}


def test_browse_paginates_at_large_offset(spark):
    master_df = spark.range(30_000).selectExpr(
        "2 * id AS line_no", "string(id) AS mancodigo"
    )
    rows = sorted(serving.browse(master_df, {}, limit=2, offset=25_000).rows.collect())
    assert rows == [
        (50_000, "25000", 25_001, 30_000),
        (50_002, "25001", 25_002, 30_000),
    ]


def test_top_treats_missing_score_column_as_zero(master):
    ranking = json.loads(serving.top(master, {"sitp": -1, "parques": 2}, n=3).json())
    assert (ranking["n"], ranking["weights"]) == (3, {"sitp": -1, "parques": 2})
    assert [list(row.values()) for row in ranking["data"]] == [
        ["004", 2, 4, None, 0, -4],
        ["001", 3, 5, None, 0, -5],
        ["002", None, None, None, 0, None],
    ]


@pytest.mark.parametrize("arguments", [{"limit": 0}, {"limit": 5_001}, {"offset": -1}])
def test_browse_rejects_invalid_limit_or_offset(master, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        serving.browse(master, {}, **arguments)


@pytest.mark.parametrize(("weight", "n"), [(1, 0), (1, 101), (float("nan"), 5)])
def test_top_rejects_invalid_weight_or_n(master, weight, n):
    with pytest.raises(ValueError, match="must be"):
        serving.top(master, {"sitp": weight}, n)


def test_feed_preserves_null_fields(listings):
    assert json.loads(serving.feed(listings, STORE, columns=["created_at"]).json())[
        "items"
    ] == [
        {"created_at": "2025-01-02T12:00:00.000005Z", "cover_url": f"{PREFIX}c.jpg"},
        {"created_at": None, "cover_url": None},
    ]
    assert json.loads(serving.feed(listings, STORE, limit=0).json()) == {"items": []}


def test_export_feed_supports_any_row_count_and_any_view_with_cover_path(
    spark, tmp_path
):
    spark.range(6_000).selectExpr(
        "id", "if(id = 0, '', 'c') AS cover_path"
    ).createOrReplaceTempView("covers")
    assert (
        serving.export_feed(spark, "covers", STORE, str(tmp_path), ["id"]).count()
        == 6_000
    )
    documents = {row.value for row in read_documents(spark, str(tmp_path)).collect()}
    assert {
        '{"id":0,"cover_url":null}',
        f'{{"id":5999,"cover_url":"{PREFIX}c"}}',
    } < documents
    limited = serving.export_feed(spark, "covers", STORE, str(tmp_path), limit=7)
    assert (limited.count(), limited.columns) == (7, ["id", "cover_path", "cover_url"])
    for view, columns, expected_error in (
        ("nowhere", None, "nowhere"),
        ("covers", ["id", "price"], "no column price"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            serving.export_feed(spark, view, STORE, str(tmp_path), columns)


def test_publish_details_filters_by_id(spark, listings, tmp_path):
    schema = "image_id bigint, listing_id string, sort_order int, image_path string"
    images = table(
        spark, schema, [(1, "aa", None, ""), (2, "aa", 3, "p"), (3, "bb", 1, "q")]
    )
    serving.publish_details(
        listings, images, STORE, str(tmp_path), ids=["AA", "unknown"]
    )
    (document,) = (
        json.loads(row.value) for row in read_documents(spark, str(tmp_path)).collect()
    )
    assert document["listing"] == {
        "listing_id": "aa",
        "cover_path": None,
        "created_at": None,
        "cover_url": None,
    }
    assert [list(image.values()) for image in document["images"]] == [
        [2, 3, "p", f"{PREFIX}p"],
        [1, None, "", None],
    ]
