"""Stored tables are identical regardless of batch boundaries, batch order and crashes between batches."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from blockreach.functions.urls import ImageStore
from blockreach.jobs import stop_updates
from blockreach.operators.layers import point_layer, polygon_layer
from blockreach.sources.keyed_table import KeyedTable
from blockreach.sources.stored import read_table
from blockreach.sources.tables import SCHEMAS, Tables
from blockreach.sources.tiled_layer import TiledLayer
from blockreach.streaming.block_counts import AmenityCounts, StopEditCounts
from blockreach.streaming.listings import ListingAccess, ListingGalleries, ListingViews
from blockreach.streaming.page_ingest import PageIngestPipeline
from tests.support.odd_rows import (
    box,
    place_in_degrees,
    place_in_metres,
    make_timestamp,
    place,
)
from tests.support.samples import table

STORE = ImageStore("", "b")
PREFIX = "/storage/v1/object/public/b/"
HERE, THERE = place(50, 50), place(5_050, 50)
STOPS = [(1, "one", *HERE), (1, "one", *HERE), (2, "two", *HERE), (3, "three", *HERE)]
# Stop 1 is deleted, stop 2 is deleted and reinserted at another location, and stop 4 is new.
LATER_EDITS = [
    (11, 1, "delete", None, None, make_timestamp(5, 1), make_timestamp(12, 1)),
    (12, 2, "upsert", *THERE, make_timestamp(5, 1), make_timestamp(12, 1)),
    (13, 4, "upsert", *THERE, make_timestamp(5, 1), make_timestamp(12, 1)),
]
EARLIER_EDITS = [
    (14, 1, "upsert", *THERE, make_timestamp(2, 1), make_timestamp(12, 1)),
    (15, 2, "delete", None, None, make_timestamp(2, 1), make_timestamp(12, 1)),
    (16, 3, "rename", None, None, make_timestamp(2, 1), make_timestamp(12, 1)),
]


class IncrementalInputs(Tables):
    """Input tables that are appended to one file at a time."""

    def add(self, name, rows):
        table(self.spark, SCHEMAS[name], rows).coalesce(1).write.mode("append").parquet(
            self.path(name)
        )


@pytest.fixture
def folder(spark, tmp_path):
    """Return input tables with two city blocks, one around HERE and one around THERE."""
    tables = IncrementalInputs(spark, str(tmp_path / "in"))
    tables.add(
        "city_blocks",
        [
            (n, None, None, None, 1, place_in_metres(box(5_000 * n, 0, 100, 100)))
            for n in range(2)
        ],
    )
    return tables


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that makes an action fail right after its next keyed-table upsert, before any commit."""

    def upsert_then_fail(self, changes, batch, original_upsert=KeyedTable.upsert):
        original_upsert(self, changes, batch)
        raise OSError("stopped")

    def run_with_crash(action):
        with monkeypatch.context() as patched, pytest.raises(
            (OSError, StreamingQueryException), match="stopped"
        ):
            patched.setattr(KeyedTable, "upsert", upsert_then_fail)
            action()

    return run_with_crash


def edits(spark, rows):
    return table(spark, SCHEMAS["stop_edits"], rows)


def listing(listing_id, position=(None, None), cover=None):
    return listing_id, "title", None, None, None, None, *position, cover, None


def collect_state_metrics(query):
    """Await the query and return (total keys, keys updated by the last batch) for each stateful operator."""
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    assert all(
        op.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
        for op in operators
    )
    assert all(
        op.customMetrics["rocksdbGetCount"] < op.numRowsTotal / 2 for op in operators
    )
    return [(op.numRowsTotal, op.numRowsUpdated) for op in operators]


@pytest.mark.parametrize(
    "batches",
    [(LATER_EDITS, EARLIER_EDITS), (EARLIER_EDITS, LATER_EDITS + EARLIER_EDITS)],
)
def test_merge_is_independent_of_batching_and_order(spark, tmp_path, batches):
    stop_updates.init_stop_layer(
        table(spark, SCHEMAS["bus_stops"], STOPS), f"{tmp_path}/stops"
    )
    for batch in batches:
        stop_updates.merge_edits(
            edits(spark, batch), f"{tmp_path}/stops", f"{tmp_path}/rejects"
        )
    merged = sorted(stop_updates.read_stop_layer(spark, f"{tmp_path}/stops").collect())
    assert merged == [
        (2, "two", *THERE, 12, 2),
        (3, "three", *HERE, None, 0),
        (4, None, *THERE, 13, 1),
    ]
    assert read_table(spark, f"{tmp_path}/rejects").select(
        "edit_id", "reason"
    ).collect() == [(16, "unknown_kind")]


def test_stop_scores_apply_edits_exactly_once(spark, folder, tmp_path, crashing):
    scores = stop_updates.StopScores(folder.blocks(), str(tmp_path / "out"))
    scores.start(table(spark, SCHEMAS["bus_stops"], STOPS))
    crashing(lambda: scores.apply(edits(spark, EARLIER_EDITS)))
    assert sorted(scores.apply(edits(spark, LATER_EDITS)).collect()) == [
        (0, 3, 1, 5, 3),
        (1, 0, 2, 3, 5),
    ]
    assert scores.apply(edits(spark, LATER_EDITS + EARLIER_EDITS)).isEmpty()
    assert sorted(scores.read().collect()) == [(0, 1, 3), (1, 2, 5)]


def test_streamed_amenities_are_counted_exactly_once(folder, tmp_path, crashing):
    counts = AmenityCounts(folder.blocks(), str(tmp_path / "out"), ["stops"])

    def run_stream():
        counts.start(
            {"stops": (point_layer(folder.stream("bus_stops", 1)), "stop_id")}
        ).awaitTermination()

    folder.add("bus_stops", STOPS[:3])
    crashing(run_stream)
    folder.add("bus_stops", STOPS)
    run_stream()
    assert sorted(counts.read().collect()) == [(0, 3), (1, 0)]


def test_streamed_edits_decrement_counts_and_stale_edits_are_ignored(
    folder, tmp_path, crashing
):
    counts = StopEditCounts(folder.blocks(), str(tmp_path / "out"))

    def run_stream():
        counts.start(
            folder.read("bus_stops"), folder.stream("stop_edits", 1)
        ).awaitTermination()

    folder.add("bus_stops", STOPS)
    folder.add("stop_edits", LATER_EDITS[:1])
    run_stream()
    assert sorted(counts.read().collect()) == [(0, 2, 0), (1, 0, 0)]
    folder.add("stop_edits", LATER_EDITS)
    crashing(run_stream)
    folder.add("stop_edits", EARLIER_EDITS)
    run_stream()
    assert sorted(counts.read().collect()) == [(0, 1, 0), (1, 2, 2)]


def test_small_batch_reads_only_affected_tiles_and_keys(
    spark, folder, tmp_path, monkeypatch
):
    distant_blocks = [
        (n, None, None, None, 1, place_in_metres(box(60_000 * n, 0, 100, 100)))
        for n in range(2, 8)
    ]
    folder.add(
        "city_blocks",
        [
            *distant_blocks,
            (8, None, None, None, 1, place_in_metres(box(700, 0, 90_000, 100))),
        ],
    )
    folder.add(
        "bus_stops", [(n, None, *place(60_000 * (n % 8), 0)) for n in range(1, 41)]
    )
    counts = AmenityCounts(folder.blocks(), str(tmp_path / "out"), ["stops"])
    layers = {"stops": (point_layer(folder.stream("bus_stops")), "stop_id")}
    reads = {}
    counts.start(layers).awaitTermination()

    monkeypatch.setattr(
        TiledLayer,
        "near",
        lambda *args, read=TiledLayer.near: reads.setdefault("near", read(*args)),
    )
    folder.add("bus_stops", [(41, None, *HERE)])
    assert collect_state_metrics(counts.start(layers)) == [(41, 1)] * 2
    monkeypatch.undo()
    assert sorted(row.fid for row in reads["near"].collect()) == [0, 1, 8]
    assert (
        "PartitionFilters: [tile"
        in reads["near"]._jdf.queryExecution().executedPlan().toString()
    )
    assert dict(counts.read().collect()) == {
        0: 6,
        1: 0,
        **dict.fromkeys(range(2, 8), 5),
        8: 11,
    }


def test_many_edits_to_one_stop_update_one_state_key(folder, tmp_path):
    counts = StopEditCounts(folder.blocks(), str(tmp_path / "out"))

    def start_stream():
        return counts.start(folder.read("bus_stops"), folder.stream("stop_edits"))

    # Use tied pre-epoch timestamps, and ids too large to distinguish at double precision.
    pre_epoch = make_timestamp(5, 1).replace(year=1960)
    max_id = 2**62
    folder.add("bus_stops", [(n, None, *HERE) for n in range(200)])
    folder.add(
        "stop_edits", [(-5, 8, "upsert", float("nan"), None, pre_epoch, pre_epoch)]
    )
    start_stream().awaitTermination()
    folder.add(
        "stop_edits",
        [
            (max_id - n, 7, "delete", None, None, pre_epoch, pre_epoch)
            for n in range(1, 300)
        ],
    )
    folder.add(
        "stop_edits",
        [
            (max_id, 7, "upsert", *THERE, pre_epoch, pre_epoch),
            (-6, 8, "upsert", *HERE, pre_epoch, pre_epoch),
        ],
    )
    assert collect_state_metrics(start_stream()) == [(200, 1)]
    assert sorted(counts.read().collect()) == [(0, 198, 0), (1, 1, 1)]


def test_new_image_updates_only_its_listing(spark, folder, tmp_path):
    galleries = ListingGalleries(spark, str(tmp_path / "out"), STORE)

    def start_stream():
        return galleries.start(
            folder.stream("listings"), folder.stream("listing_images")
        )

    folder.add("listings", [listing(str(n)) for n in range(200)])
    folder.add(
        "listing_images",
        [(n, str(n), 2, "old", None) for n in range(200)]
        + [(200, None, 1, "lost", None)],
    )
    start_stream().awaitTermination()
    folder.add("listing_images", [(201, "7", 1, "new", None)])
    assert collect_state_metrics(start_stream()) == [(200, 1)]
    expected = {str(n): [f"{PREFIX}old"] for n in range(200)} | {
        "7": [f"{PREFIX}new", f"{PREFIX}old"]
    }
    assert (
        dict(galleries.read().select("listing_id", "image_urls").collect()) == expected
    )


def test_keeps_valid_page_with_highest_id_regardless_of_arrival_order(
    folder, tmp_path, crashing
):
    def make_page(page_id, offset, object_ids, status=200):
        features = [
            {"attributes": {"OBJECTID": n}, "geometry": dict(zip("xy", HERE))}
            for n in object_ids
        ]
        return (
            page_id,
            1,
            offset,
            status,
            make_timestamp(12, 1),
            json.dumps({"features": features}),
        )

    def run_stream():
        pipeline.start(folder.stream("layer_pages", 1)).awaitTermination()

    folder.add(
        "layer_downloads", [(1, "stops", "url", "1=1", 5, make_timestamp(12, 1), None)]
    )
    pipeline = PageIngestPipeline(folder.read("layer_downloads"), str(tmp_path / "out"))
    folder.add(
        "layer_pages",
        [make_page(5, 0, [1]), make_page(2, 5, [2, 3]), make_page(3, 10, [4])],
    )
    crashing(run_stream)
    folder.add(
        "layer_pages",
        [
            make_page(1, 0, [7, 8]),
            make_page(6, 5, []),
            make_page(7, 10, [9], status=503),
        ],
    )
    run_stream()
    assert sorted(pipeline.read().select("page_id", "objectid").collect()) == [
        (3, 4),
        (5, 1),
    ]
    assert pipeline.read_rejects().select("page_id", "fault").collect() == [
        (7, "http_error")
    ]


def test_streamed_listings_are_written_exactly_once(spark, folder, tmp_path, crashing):
    listing_access = ListingAccess(spark, str(tmp_path / "out"), STORE)
    parks = polygon_layer(
        table(
            spark,
            SCHEMAS["parks"],
            [(1, None, None, place_in_degrees(box(0, 0, 9, 9)))],
        ),
        "rings",
        4326,
    )

    def run_stream():
        listing_access.start(
            folder.stream("listings", 1), folder.stops(), parks
        ).awaitTermination()

    folder.add("bus_stops", STOPS)
    folder.add("listings", [listing("a", HERE, "x")])
    crashing(run_stream)
    folder.add("listings", [listing("b", THERE), listing("c")])
    run_stream()
    expected = [
        ("a", 4, 1, 1, f"{PREFIX}x"),
        ("b", 0, 0, None, None),
        ("c", None, None, None, None),
    ]
    assert sorted(listing_access.read().collect()) == expected


def test_images_are_buffered_until_their_listing_arrives(
    spark, folder, tmp_path, crashing
):
    galleries = ListingGalleries(spark, str(tmp_path / "out"), STORE)

    def run_stream():
        galleries.start(
            folder.stream("listings"), folder.stream("listing_images")
        ).awaitTermination()

    folder.add("listings", [listing("a")])
    folder.add("listing_images", [(1, "b", 2, "b2", None), (2, "never", 1, "n", None)])
    run_stream()
    assert galleries.read().collect() == [("a", "title", None, 0, [])]
    folder.add("listings", [listing("b")])
    folder.add("listing_images", [(3, "b", 1, "b1", None), (4, "a", None, "", None)])
    crashing(run_stream)
    run_stream()
    actual = sorted(galleries.read().select("listing_id", "image_urls").collect())
    assert actual == [("a", [None]), ("b", [f"{PREFIX}b1", f"{PREFIX}b2"])]


def test_views_and_visitors_are_deduplicated_across_batches(folder, tmp_path, crashing):
    def make_view(request_id, visitor, logged_day=1):
        return (
            request_id,
            make_timestamp(12, 1),
            make_timestamp(12, logged_day),
            visitor,
            "detail",
            "A",
            *7 * [None],
        )

    def run_stream():
        views.start(folder.stream("api_requests", 1)).awaitTermination()

    folder.add("listings", [listing("a")])
    views = ListingViews(folder.read("listings"), str(tmp_path / "out"))
    folder.add("api_requests", [make_view(1, "v"), make_view(2, "w", logged_day=4)])
    crashing(run_stream)
    folder.add(
        "api_requests",
        [make_view(1, "v"), make_view(3, "v"), make_view(4, "w"), make_view(5, None)],
    )
    run_stream()
    assert views.read().collect() == [("a", make_timestamp(12, 1).date(), 4, 1, 2)]
