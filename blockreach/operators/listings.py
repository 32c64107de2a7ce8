"""Property listings: the feed, detail records with image galleries, and map locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from blockreach.functions.cells import is_positive
from blockreach.functions.sqltext import quoted
from blockreach.functions.urls import ImageStore
from blockreach.operators.counts import WALKING_DISTANCE_M, count_within
from blockreach.operators.layers import (
    attribute_columns,
    point_layer,
    reproject,
    filter_usable_geometries,
)
from blockreach.operators.master import BLOCK_ID
from blockreach.operators.ordering import top_n_rows
from blockreach.operators.skew import skew_join
from blockreach.operators.spatial_join import distance_join
from blockreach.session import materialize, spread

# Snap tolerance for assigning a pin to a block, since many pins are placed in the street, at the front door.
BLOCK_SNAP_M = 30.0
# Columns the feed needs for sorting and building URLs, regardless of which columns it returns.
FEED_COLUMNS = ("listing_id", "created_at", "cover_path")


def with_cover_url(listings: DataFrame, store: ImageStore) -> DataFrame:
    """Add the public URL of each cover image."""
    return listings.withColumn("cover_url", store.url(col("cover_path")))


def get_latest_listings(
    listings: DataFrame,
    store: ImageStore,
    limit: int = 20,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest listings with their rank (``place``), the given columns (all by default) and ``cover_url``."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    latest_listings = top_n_rows(
        listings, [desc_nulls_last("created_at"), asc("listing_id")], limit
    )
    return with_cover_url(latest_listings, store).select(
        "place", *map(quoted, columns or listings.columns), "cover_url"
    )


def with_galleries(
    listings: DataFrame, images: DataFrame, store: ImageStore
) -> DataFrame:
    """Add ``cover_url`` and an ``images`` array sorted by ``sort_order`` (nulls last) and ID, with a ``url`` per image.

    Images without a matching listing are dropped first, so large groups of orphans never reach ``collect_list``.
    Only galleries that appear in the result are collected into a single row.
    """
    matched_images = skew_join(
        images, listings.select("listing_id"), ["listing_id"], ["image_id"], "left_semi"
    )
    galleries = matched_images.groupBy("listing_id").agg(
        collect_list(gallery_entry()).alias("images")
    )
    enriched = with_cover_url(listings, store).join(galleries, "listing_id", "left")
    return enriched.withColumn(
        "images", ordered_gallery(coalesce("images", array()), store)
    )


def gallery_entry() -> Column:
    """Return an image row as a struct that sorts in gallery order."""
    return struct(
        isnull("sort_order").alias("unplaced"), "sort_order", "image_id", "image_path"
    )


def ordered_gallery(entries: Column, store: ImageStore) -> Column:
    """Sort an array of gallery entries and add a ``url`` to each."""

    def with_url(entry: Column) -> Column:
        fields = [
            entry[name].alias(name) for name in ("image_id", "sort_order", "image_path")
        ]
        return struct(*fields, store.url(entry["image_path"]).alias("url"))

    return transform(sort_array(entries), with_url)


def audit_images(listings: DataFrame, images: DataFrame) -> DataFrame:
    """Return ``image_count``, ``blank_paths``, ``repeated_paths`` and a ``verdict`` per listing ID in either table.

    Covers and images are first aggregated together by ID and path, so a very large gallery is spread across partitions.
    """
    covers = listings.selectExpr(
        "listing_id", "nullif(cover_path, '') AS path", "true AS cover"
    )
    gallery_images = images.selectExpr(
        "listing_id", "nullif(image_path, '') AS path", "false AS cover"
    )
    paths = covers.unionByName(gallery_images).groupBy("listing_id", "path")
    paths = paths.agg(
        count_if(~col("cover")).alias("images"), bool_or("cover").alias("cover")
    )
    verdict = (
        when(~bool_or("cover"), "orphan")
        .when(F.sum("images") == 0, "no_images")
        .when(expr("bool_or(cover AND path IS NULL)"), "no_cover")
        .when(expr("bool_or(cover AND images = 0)"), "cover_not_in_gallery")
        .otherwise("ok")
    )
    return paths.groupBy("listing_id").agg(
        F.sum("images").alias("image_count"),
        expr("sum(if(path IS NULL, images, 0)) AS blank_paths"),
        expr("sum(if(path IS NULL, 0, greatest(images - 1, 0))) AS repeated_paths"),
        verdict.alias("verdict"),
    )


def with_price_per_m2(listings: DataFrame) -> DataFrame:
    """Keep the listings with a finite, positive price and area, and add ``price_m2``."""
    valid_listings = listings.filter(
        is_positive(col("price")) & is_positive(col("area_m2"))
    )
    return valid_listings.withColumn("price_m2", try_divide("price", "area_m2"))


def distinct_pins(listings: DataFrame) -> DataFrame:
    """Return a layer of distinct usable locations with a ``pin`` ID, so that a common default pin is measured once."""
    pins = reproject(
        filter_usable_geometries(
            point_layer(spread(listings.select("lon", "lat").distinct(), "lon", "lat"))
        )
    )
    return materialize(pins.withColumn("pin", monotonically_increasing_id()))


def join_pins(
    listings: DataFrame, pin_results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-pin results back to the listings on their coordinates."""
    return skew_join(
        listings,
        pin_results.drop("pin", "geometry"),
        ["lon", "lat"],
        ["listing_id"],
        how,
    )


def with_amenity_counts(
    listings: DataFrame,
    layers: Mapping[str, DataFrame],
    distance: float = WALKING_DISTANCE_M,
) -> DataFrame:
    """Keep the listings with a usable location and add each named layer's count of rows within ``distance``."""
    return join_pins(
        listings,
        count_within(distinct_pins(listings), "pin", layers, distance),
        "inner",
    )


def match_pins_to_blocks(
    listings: DataFrame, blocks: DataFrame, distance: float = BLOCK_SNAP_M
) -> DataFrame:
    """Match each pin to the nearest block within ``distance`` (lowest ID on ties), adding its attributes and ``on_block``."""
    pins = distinct_pins(listings)
    pairs = distance_join(blocks, pins.select("pin", "geometry"), distance)
    block = struct(
        *attribute_columns(blocks), (col("distance_m") == 0).alias("on_block")
    )
    nearest_blocks = pairs.groupBy("pin").agg(
        min_by(block, struct("distance_m", BLOCK_ID)).alias("block")
    )
    return pins.drop("geometry").join(nearest_blocks.select("pin", "block.*"), "pin")
