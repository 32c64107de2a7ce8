"""Maintain listing tables from streams of listings, images and page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from blockreach.functions.times import utc_date
from blockreach.functions.urls import ImageStore
from blockreach.operators.counts import WALKING_DISTANCE_M
from blockreach.operators.layers import deduplicate_shapes
from blockreach.operators.listings import (
    distinct_pins,
    gallery_entry,
    join_pins,
    ordered_gallery,
    with_cover_url,
)
from blockreach.operators.spatial_join import distance_join, sum_within
from blockreach.sources.keyed_table import KeyedTable, sum_by_key, keep_latest
from blockreach.sources.tiled_layer import TiledLayer
from blockreach.streaming.runner import start_foreach_batch
from blockreach.streaming.state import deduplicate_rows

_LATE_AFTER_MICROS = 24 * 3_600 * 1_000_000


class ListingAccess:
    """Streaming job that enriches each listing with its cover URL, nearby stop and park counts and nearest stop."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        image_store: ImageStore,
        distance: float = WALKING_DISTANCE_M,
    ) -> None:
        self._location = location
        self._store = image_store
        self._distance = distance
        schema = "listing_id string, stop_count bigint, park_count bigint, nearest_stop_id bigint, cover_url string"
        self._feed = KeyedTable(spark, f"{location}/feed", schema)
        self._stops, self._parks = (
            TiledLayer(spark, f"{location}/{name}") for name in ("stops", "parks")
        )

    def start(
        self,
        listings: DataFrame,
        stops: DataFrame | None,
        parks: DataFrame | None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start enriching a stream of listings. The static layers are stored by tile, so a batch reads only nearby tiles.

        Pass None for a layer to reuse the one stored by a previous run.
        """
        for layer, tiled_layer, name in (
            (stops, self._stops, "stop"),
            (parks, self._parks, "park"),
        ):
            if layer is not None:
                aggregations = F.min(f"{name}_id").alias(f"{name}_id"), count(
                    "*"
                ).alias(f"{name}_count")
                tiled_layer.store(deduplicate_shapes(layer, *aggregations))

        def enrich(batch_df: DataFrame, batch_id: int) -> None:
            pin_stats = self._surroundings(distinct_pins(batch_df))
            self._feed.upsert(
                with_cover_url(join_pins(batch_df, pin_stats), self._store), batch_id
            )

        return start_foreach_batch(
            listings.select("listing_id", "lon", "lat", "cover_path"),
            enrich,
            self._location,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one row per listing."""
        return self._feed.read()

    def _surroundings(self, pins: DataFrame) -> DataFrame:
        stops, parks = (
            tiled_layer.near(pins, self._distance)
            for tiled_layer in (self._stops, self._parks)
        )
        points = pins.select("pin", "geometry")
        nearest_stop_id = F.min(struct("distance_m", "stop_id"))["stop_id"].alias(
            "nearest_stop_id"
        )
        stops_by_pin = distance_join(stops, points, self._distance).groupBy("pin")
        pin_stats = pins.join(
            stops_by_pin.agg(F.sum("stop_count").alias("stop_count"), nearest_stop_id),
            "pin",
            "left",
        )
        pin_stats = pin_stats.join(
            sum_within(parks, points, self._distance, ["pin"], ["park_count"]),
            "pin",
            "left",
        )
        return pin_stats.fillna(0, ["stop_count", "park_count"])


class ListingGalleries:
    """Streaming job that builds listing detail records. Images may arrive before their listing or any time after it.

    Spark's state store holds the data received for each listing id, and a micro-batch rebuilds only the records for
    the ids it contains. Images whose listing has not arrived yet are buffered together under that listing id.
    """

    def __init__(
        self, spark: SparkSession, location: str, image_store: ImageStore
    ) -> None:
        self._location = location
        self._store = image_store
        schema = "listing_id string, title string, cover_url string, image_count int, image_urls array<string>"
        merge_latest = keep_latest(["listing_id"], "batch")
        self._records = KeyedTable(
            spark, f"{location}/records", f"{schema}, batch bigint", merge_latest
        )

    def start(
        self,
        listings: DataFrame,
        images: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the listing and image streams."""
        listing_events = listings.select(
            "listing_id", struct("title", "cover_path").alias("listing")
        )
        image_events = images.filter(isnotnull("listing_id")).select(
            "listing_id", gallery_entry().alias("image")
        )
        events_by_listing = listing_events.unionByName(
            image_events, allowMissingColumns=True
        ).groupBy("listing_id")
        galleries = events_by_listing.agg(
            F.max("listing").alias("listing"), collect_list("image").alias("images")
        )
        return start_foreach_batch(
            galleries.filter(isnotnull("listing")),
            self._rebuild,
            self._location,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return one record per listing received so far."""
        return self._records.read().drop("batch")

    def _rebuild(self, batch_df: DataFrame, batch_id: int) -> None:
        records = with_cover_url(
            batch_df.select("listing_id", "listing.*", "images"), self._store
        )
        urls = ordered_gallery(col("images"), self._store)["url"]
        derived_columns = {
            "image_count": array_size("images"),
            "image_urls": urls,
            "batch": lit(batch_id),
        }
        self._records.upsert(records.withColumns(derived_columns), batch_id)


class ListingViews:
    """Streaming job that counts detail views and distinct visitors per listing and UTC day.

    Views logged more than a day late are counted separately.
    """

    def __init__(self, listings: DataFrame, location: str) -> None:
        self._listings = listings.select("listing_id")
        self._location = location
        schema = "listing_id string, view_day date, timely_views bigint, late_views bigint, visitors bigint"
        self._days = KeyedTable(
            listings.sparkSession,
            f"{location}/days",
            schema,
            sum_by_key("listing_id", "view_day"),
        )

    def start(
        self, requests: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming the request log. State is kept per request and per visit to avoid hot keys on popular listings."""
        # Each view emits a request event and, unless it is late, a visitor event. Events are deduplicated before counting.
        event_structs = "array(struct(request_id, string(NULL) AS visitor), struct(bigint(NULL) AS request_id, visitor))"
        events = requests.filter(
            "endpoint = 'detail' AND listing_id IS NOT NULL"
        ).select(
            lower("listing_id").alias("listing_id"),
            utc_date(col("requested_at")).alias("view_day"),
            (
                unix_micros("logged_at") - unix_micros("requested_at")
                > _LATE_AFTER_MICROS
            ).alias("late"),
            inline(expr(event_structs)),
        )
        unique_events = deduplicate_rows(
            events.filter("request_id IS NOT NULL OR visitor IS NOT NULL AND NOT late")
        )
        return start_foreach_batch(
            unique_events, self._count, self._location, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return one row per listing and day with at least one view.

        Unknown listing ids are filtered out at read time, so micro-batches never have to read the listings.
        """
        return self._days.read().join(self._listings, "listing_id", "left_semi")

    def _count(self, events: DataFrame, batch_id: int) -> None:
        daily_counts = events.groupBy("listing_id", "view_day").agg(
            expr("count_if(request_id IS NOT NULL AND NOT late) AS timely_views"),
            count_if("late").alias("late_views"),
            count("visitor").alias("visitors"),
        )
        self._days.upsert(daily_counts, batch_id)
