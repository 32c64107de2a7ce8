"""Queries on property listings: their images, nearby amenities and prices."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    asc,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    struct,
    try_divide,
)

from blockreach.functions.cells import is_finite, is_positive
from blockreach.functions.urls import ImageStore
from blockreach.jobs import serving
from blockreach.operators import comparables, history, master, models, scoring
from blockreach.operators import listings as homes
from blockreach.operators.counts import WALKING_DISTANCE_M
from blockreach.operators.layers import point_layer, filter_usable_geometries
from blockreach.operators.ordering import top_n_rows
from blockreach.operators.requests import answer_details
from blockreach.operators.stop_edits import stop_versions
from blockreach.plans.proximity import stops_and_parks
from blockreach.session import materialize, new_run_folder
from blockreach.sources.tables import Tables

IMAGE_STORE = ImageStore("https://media.example.test/")
FEED_VIEW = "listings_feed"
COMPARABLES = 10
TRAINING_ENDS = datetime.datetime(2025, 9, 1, tzinfo=datetime.UTC)


def listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest listings from a catalog view with their cover image URLs, and write them as JSON."""
    view = f"listings_feed_{uuid.uuid4().hex}"
    Tables(spark, data_dir).read("listings").createTempView(view)
    try:
        feed = serving.feed_from_view(spark, view, IMAGE_STORE).deliver(
            new_run_folder(spark, "feed")
        )
    finally:
        spark.catalog.dropTempView(view)
    return feed.select("listing_id", *feed.drop("listing_id").columns)


def export_feed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five columns of the ``listings_feed`` view, plus cover URLs, to JSON Lines and return all rows."""
    Tables(spark, data_dir).read("listings").createOrReplaceTempView(FEED_VIEW)
    columns = ["listing_id", "title", "offer", "price", "cover_path"]
    return serving.export_feed(
        spark, FEED_VIEW, IMAGE_STORE, new_run_folder(spark, "feed-export"), columns
    )


def listing_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its ordered images and their URLs, and write one JSON document per listing."""
    details = serving.publish_details(
        *_read_listings_and_images(spark, data_dir),
        IMAGE_STORE,
        new_run_folder(spark, "details"),
    )
    image_count = array_size("images").alias("image_count")
    return details.select(
        "listing_id", "title", "cover_path", "cover_url", image_count, "images"
    )


def answer_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged detail request as found, unknown or malformed, with its response title and image URLs."""
    request_log = Tables(spark, data_dir).read("api_requests")
    return answer_details(
        request_log, *_read_listings_and_images(spark, data_dir), IMAGE_STORE
    )


def listing_image_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return image counts and the first failed image check for each listing ID in the listings or images table."""
    return homes.audit_images(*_read_listings_and_images(spark, data_dir))


def locate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to the block that contains it or is within 30 m, and add that block's stored scores."""
    tables = Tables(spark, data_dir)
    located = _with_location_scores(
        tables, tables.read("listings").select("listing_id", "lon", "lat")
    )
    return located.select(
        "listing_id",
        "fid",
        "mancodigo",
        "district_code",
        "on_block",
        *master.STORED_SCORES,
    )


def listing_access_since_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stops within 800 m of each geolocated, dated listing at posting time and now, with losses and gains."""
    tables = Tables(spark, data_dir)
    listings = filter_usable_geometries(
        point_layer(tables.read_spread("listings").filter("created_at IS NOT NULL"))
    )
    stops = stop_versions(tables.read("bus_stops"), tables.read("stop_edits"))
    changes = history.changes_since(
        listings, "listing_id", "created_at", stops, "stop_id", WALKING_DISTANCE_M
    )
    return changes.withColumnsRenamed(
        {name: f"stops_{name}" for name in changes.columns[1:]}
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price per m2 to the median of its ten nearest of the same offer type within 800 m."""
    is_valid = (
        isnotnull("offer") & is_positive(col("price")) & is_positive(col("area_m2"))
    )
    listings = Tables(spark, data_dir).read_spread("listings").filter(is_valid)
    points = point_layer(
        listings.selectExpr(
            "listing_id", "offer", "price / area_m2 AS price_m2", "lon", "lat"
        )
    )
    neighbours = comparables.with_neighbours(
        points, "listing_id", "offer", ["price_m2"], COMPARABLES, WALKING_DISTANCE_M
    )
    median = comparables.median(col("neighbours.price_m2")).alias("median_price_m2")
    compared = neighbours.select(
        "listing_id",
        "price_m2",
        col("neighbours.listing_id").alias("comparable_ids"),
        median,
    )
    return compared.withColumn(
        "relative_price", try_divide("price_m2", "median_price_m2")
    )


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rentals of at least 40 m2 priced up to 4,000,000, by access score with stops weighted 2x."""
    tables = Tables(spark, data_dir)
    listings = tables.read("listings").select(
        "listing_id", "offer", "price", "area_m2", "lon", "lat", "cover_path"
    )
    with_counts = materialize(
        homes.with_amenity_counts(listings, stops_and_parks(tables))
    )
    scored = scoring.score_counts(
        with_counts, {"stop_count": "stop_score", "park_count": "park_score"}
    )
    predicate = expr(
        "offer = 'rent' AND price > 0 AND price <= 4000000 AND area_m2 >= 40"
    ) & is_finite(col("area_m2"))
    total_score = master.weighted_total(
        [(col("stop_score"), 2.0), (col("park_score"), 1.0)]
    )
    sort_order = [desc("total_score"), asc("price"), asc("listing_id")]
    ranked = top_n_rows(
        scored.filter(predicate).withColumn("total_score", total_score), sort_order, 20
    )
    ranked = homes.with_cover_url(ranked, IMAGE_STORE)
    metrics = master.metric_column_names(["stop", "park"])
    return ranked.select(
        "listing_id", "place", "price", *metrics, "total_score", "cover_url"
    )


def price_percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each priced listing's exact percentile and score by price per m2 within its offer type."""
    prices = homes.with_price_per_m2(Tables(spark, data_dir).read("listings")).select(
        "listing_id", "offer", "price_m2"
    )
    return scoring.percentile_scores(prices, "price_m2", "listing_id", by=["offer"])


def price_by_block_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per m2 by offer type and block scores, and its ratio to the offer type's median."""
    # Emit each listing twice: once with its scores and once with null scores for the offer-level rollup.
    grains = explode(array(struct(*master.STORED_SCORES), lit(None))).alias("scores")
    prices = _priced_with_scores(Tables(spark, data_dir)).select(
        "offer", "price_m2", grains
    )
    medians = materialize(scoring.medians(prices, "price_m2", ["offer", "scores"]))
    offer_medians = medians.filter("scores IS NULL").selectExpr(
        "offer", "median AS offer_median"
    )
    compared = medians.filter("scores IS NOT NULL").join(offer_medians, "offer")
    return compared.selectExpr(
        "offer",
        "scores.*",
        "rows AS listing_count",
        "median AS median_price_m2",
        "try_divide(median, offer_median) AS relative_price",
    )


def learn_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log price per m2 on stop and park scores for each offer type and return the coefficients."""
    training_data = _priced_with_scores(Tables(spark, data_dir))
    fitted = models.fit_grouped_regressions(
        training_data, "offer", log("price_m2"), *master.STORED_SCORES
    )
    return fitted.withColumnsRenamed(
        {"first_slope": "w_sitp", "second_slope": "w_parques"}
    )


def predict_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for listings from September 2025 onwards, training on earlier listings and their amenities."""
    tables = Tables(spark, data_dir)
    listings = tables.read("listings").select(
        "listing_id", "offer", "price", "area_m2", "lon", "lat", "created_at"
    )
    is_valid = (
        col("offer").isin("rent", "sale")
        & is_positive(col("area_m2"))
        & isnotnull("created_at")
    )
    layers = stops_and_parks(tables)
    with_counts = materialize(
        homes.with_amenity_counts(listings.filter(is_valid), layers)
    )
    predictions = models.predict_prices(
        with_counts, col("created_at") < TRAINING_ENDS, list(layers)
    )
    return predictions.select("listing_id", "offer", "price", "predicted_price")


def _read_listings_and_images(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.read("listings"), tables.read("listing_images")


def _with_location_scores(tables: Tables, listings: DataFrame) -> DataFrame:
    blocks = tables.blocks().select("fid", "mancodigo", "district_code", "geometry")
    pins = materialize(homes.match_pins_to_blocks(listings, blocks))
    return homes.join_pins(
        listings, master.with_stored_scores(pins, "pin", tables.read("master_table"))
    )


def _priced_with_scores(tables: Tables) -> DataFrame:
    prices = homes.with_price_per_m2(tables.read("listings")).select(
        "listing_id", "offer", "price_m2", "lon", "lat"
    )
    return _with_location_scores(tables, prices.filter(isnotnull("offer"))).dropna(
        subset=list(master.STORED_SCORES)
    )
