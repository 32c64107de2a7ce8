"""Queries that update stored tables from a batch of edits, or from streams run until all available data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockreach.functions.projection import EPSG_WGS84
from blockreach.jobs import stop_updates
from blockreach.operators.layers import point_layer, polygon_layer
from blockreach.plans.listings import IMAGE_STORE
from blockreach.session import new_run_folder
from blockreach.sources.tables import Tables
from blockreach.streaming.block_counts import AmenityCounts, StopEditCounts
from blockreach.streaming.listings import ListingAccess, ListingGalleries, ListingViews
from blockreach.streaming.page_ingest import PageIngestPipeline


def merge_stop_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed of added, moved and deleted stops into the stored stop layer, and return the result."""
    tables = Tables(spark, data_dir)
    folder = new_run_folder(spark, "stop-layer")
    stop_updates.init_stop_layer(tables.read("bus_stops"), f"{folder}/stops")
    stop_updates.merge_edits(
        tables.read("stop_edits"), f"{folder}/stops", f"{folder}/rejects"
    )
    return stop_updates.read_stop_layer(spark, f"{folder}/stops")


def incremental_stop_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stop edits incrementally, and return the blocks whose stored stop count or score changed."""
    tables = Tables(spark, data_dir)
    scores = stop_updates.StopScores(
        tables.blocks(), new_run_folder(spark, "stop-scores")
    )
    scores.start(tables.read("bus_stops"))
    return scores.apply(tables.read("stop_edits"))


def stream_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stops and parks within 800 m of each block, reading both layers as streams."""
    tables = Tables(spark, data_dir)
    layers = {
        "stop_count": (point_layer(tables.stream("bus_stops")), "stop_id"),
        "park_count": (
            polygon_layer(tables.stream("parks"), "rings", EPSG_WGS84),
            "park_id",
        ),
    }
    pipeline = AmenityCounts(
        tables.blocks(), new_run_folder(spark, "amenity-counts"), list(layers)
    )
    pipeline.start(layers).awaitTermination()
    return pipeline.read()


def stream_stop_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit stream, counting the stops within 800 m of each block and how many an edit added or moved."""
    tables = Tables(spark, data_dir)
    pipeline = StopEditCounts(tables.blocks(), new_run_folder(spark, "edit-counts"))
    pipeline.start(
        tables.read("bus_stops"), tables.stream("stop_edits")
    ).awaitTermination()
    return pipeline.read()


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable features from streamed service pages, keeping the latest valid response for each page."""
    tables = Tables(spark, data_dir)
    pipeline = PageIngestPipeline(
        tables.read("layer_downloads"), new_run_folder(spark, "page-ingest")
    )
    pipeline.start(tables.stream("layer_pages")).awaitTermination()
    return pipeline.read().select(
        "page_id",
        "feature_no",
        "download_id",
        "result_offset",
        "layer",
        "objectid",
        "centre_x",
        "centre_y",
    )


def stream_listing_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed listing with its stops and parks within 800 m, nearest stop and cover image URL."""
    tables = Tables(spark, data_dir)
    pipeline = ListingAccess(
        spark, new_run_folder(spark, "listing-access"), IMAGE_STORE
    )
    pipeline.start(
        tables.stream("listings"), tables.stops(), tables.parks()
    ).awaitTermination()
    return pipeline.read()


def stream_listing_galleries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with its image URLs, combining two streams whose records may arrive in any order."""
    tables = Tables(spark, data_dir)
    pipeline = ListingGalleries(spark, new_run_folder(spark, "galleries"), IMAGE_STORE)
    pipeline.start(
        tables.stream("listings"), tables.stream("listing_images")
    ).awaitTermination()
    return pipeline.read()


def stream_listing_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time views, late views and distinct visitors per listing and day from the streamed request log."""
    tables = Tables(spark, data_dir)
    pipeline = ListingViews(tables.read("listings"), new_run_folder(spark, "views"))
    pipeline.start(tables.stream("api_requests")).awaitTermination()
    return pipeline.read()
