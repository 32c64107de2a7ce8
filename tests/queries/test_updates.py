"""Test that the final results of incremental and streaming queries match a full recompute."""

from blockreach.plans import updates
from tests.support.compare import assert_rows_equal, checks
from tests.support.world import build_image_url, scores


@checks(updates.incremental_stop_refresh)
def test_incremental_refresh(rows, world):
    old, new = (
        world.count_points(world.stops_after(edits))
        for edits in ([], world.valid_edits)
    )
    table = zip(world.fids, old, new, scores(old), scores(new))
    assert_rows_equal(
        rows, [row for row in table if row[1] != row[2] or row[3] != row[4]]
    )


@checks(updates.stream_amenity_counts)
def test_streaming_amenity_counts(rows, world):
    assert_rows_equal(
        rows,
        zip(
            world.fids,
            map(len, world.near_ids("bus_stops")),
            map(len, world.near_ids("parks")),
        ),
    )


@checks(updates.stream_stop_edit_counts)
def test_streaming_stop_edit_counts(rows, world):
    stops = world.stops_after(world.valid_edits)
    edited_stops = [stop for stop in stops if "edit_id" in stop]
    assert_rows_equal(
        rows,
        zip(world.fids, world.count_points(stops), world.count_points(edited_stops)),
    )


@checks(updates.stream_page_ingest)
def test_streaming_page_ingest(rows, world):
    columns = ("page_id", "feature_no", "download_id", "result_offset", "layer")
    expected = []
    for f in (feature for feature in world.features if feature["shape"]):
        expected.append(
            (
                *(f[name] for name in columns),
                f["attributes"].get("OBJECTID"),
                *f["shape"].centre,
            )
        )
    assert_rows_equal(rows, expected)


@checks(updates.stream_listing_access)
def test_streaming_listing_access(rows, world):
    stops = world.near("bus_stops", 800, "listings")
    parks = world.counts("parks", 800, "listings")
    expected = []
    for listing, shape, nearby, park_count in zip(
        world["listings"], world.shapes("listings"), stops, parks
    ):
        _, nearest = min(
            ((d, world["bus_stops"][n]["stop_id"]) for n, d in nearby.items()),
            default=(0, None),
        )
        access = (len(nearby), park_count, nearest) if shape else (None, None, None)
        expected.append(
            (listing["listing_id"], *access, build_image_url(listing["cover_path"]))
        )
    assert_rows_equal(rows, expected)


@checks(updates.stream_listing_galleries)
def test_streaming_listing_galleries(rows, world):
    expected = []
    for listing in world["listings"]:
        urls = world.image_urls(listing["listing_id"])
        expected.append(
            (
                listing["listing_id"],
                listing["title"],
                build_image_url(listing["cover_path"]),
                len(urls),
                urls,
            )
        )
    assert_rows_equal(rows, expected)
