"""Test the listing queries against plain Python and brute-force geometry reference implementations."""

import math
import re
import statistics

import numpy as np

from blockreach.plans import listings as plans
from tests.support.compare import assert_rows_equal, checks
from tests.support.world import (
    build_image_url,
    group_by_key,
    is_positive_finite,
    scores,
)


def match_listings_to_blocks(world):
    """Yield (listing, nearest block, distance), or (listing, None, None) if no block is within 30 m."""
    for listing, distances in zip(
        world["listings"], world.near("city_blocks", 30, "listings")
    ):
        nearest = min(
            distances,
            key=lambda n: (round(distances[n], 6), world.blocks[n]["fid"]),
            default=None,
        )
        yield (
            (listing, None, None)
            if nearest is None
            else (listing, world.blocks[nearest], distances[nearest])
        )


def group_examples_by_offer(world):
    examples = []
    for listing, block, _ in match_listings_to_blocks(world):
        is_valid = (
            listing["offer"] is not None
            and is_positive_finite(listing["price"])
            and is_positive_finite(listing["area_m2"])
        )
        if is_valid and block and None not in world.stored_scores(block):
            examples.append(
                (
                    listing["offer"],
                    world.stored_scores(block),
                    listing["price"] / listing["area_m2"],
                )
            )
    return group_by_key(examples, lambda example: example[0])


@checks(plans.listing_feed)
def test_feed_returns_latest_listings(rows, world):
    def newest_first(listing):
        return (
            -listing["created_at"].timestamp() if listing["created_at"] else math.inf
        ), listing["listing_id"]

    latest = enumerate(sorted(world["listings"], key=newest_first)[:20], 1)
    expected = [
        (
            row["listing_id"],
            n,
            *list(row.values())[1:],
            build_image_url(row["cover_path"]),
        )
        for n, row in latest
    ]
    assert_rows_equal(rows, expected)


@checks(plans.listing_details)
def test_listing_details(rows, world):
    expected = []
    image_fields = ("image_id", "sort_order", "image_path")
    for listing in world["listings"]:
        gallery, cover = (
            world.galleries.get(listing["listing_id"], []),
            listing["cover_path"],
        )
        images = [
            {
                **{name: image[name] for name in image_fields},
                "url": build_image_url(image["image_path"]),
            }
            for image in gallery
        ]
        expected.append(
            (
                listing["listing_id"],
                listing["title"],
                cover,
                build_image_url(cover),
                len(images),
                images,
            )
        )
    assert_rows_equal(rows, expected)


@checks(plans.answer_detail_requests)
def test_detail_requests(rows, world):
    listings = {listing["listing_id"]: listing for listing in world["listings"]}
    expected = {}
    for request in (
        request for request in world["api_requests"] if request["endpoint"] == "detail"
    ):
        listing_id = (request["listing_id"] or "").lower()
        if not re.fullmatch(
            "-".join(f"[0-9a-f]{{{n}}}" for n in (8, 4, 4, 4, 12)), listing_id
        ):
            response = ("malformed", None, None, [])
        elif listing := listings.get(listing_id):
            response = (
                "found",
                listing["title"],
                build_image_url(listing["cover_path"]),
                world.image_urls(listing_id),
            )
        else:
            response = ("unknown", None, None, [])
        expected[request["request_id"]] = (request["request_id"], *response)
    assert_rows_equal(rows, expected.values())


@checks(plans.locate_listings)
def test_listings_are_matched_to_nearest_block(rows, world):
    expected = []
    for listing, b, distance in match_listings_to_blocks(world):
        block_values = (
            (
                b["fid"],
                b["mancodigo"],
                b["district_code"],
                distance == 0,
                *world.stored_scores(b),
            )
            if b
            else ()
        )
        expected.append((listing["listing_id"], *(block_values or 6 * [None])))
    assert_rows_equal(rows, expected)


@checks(plans.search_listings)
def test_search_filters_and_ranks_listings(rows, world):
    valid_indices = [n for n, shape in enumerate(world.shapes("listings")) if shape]
    stops, parks = (
        np.array(world.counts(table, 800, "listings"))[valid_indices].tolist()
        for table in ("bus_stops", "parks")
    )
    matches = []
    for n, *metrics in zip(valid_indices, stops, scores(stops), parks, scores(parks)):
        listing = world["listings"][n]
        price, area = listing["price"], listing["area_m2"]
        if (
            listing["offer"] == "rent"
            and is_positive_finite(price)
            and price <= 4e6
            and is_positive_finite(area)
            and area >= 40
        ):
            total_score = 2.0 * metrics[1] + metrics[3]
            matches.append(
                (
                    listing["listing_id"],
                    price,
                    *metrics,
                    total_score,
                    build_image_url(listing["cover_path"]),
                )
            )
    matches.sort(key=lambda row: (-row[-2], row[1], row[0]))
    assert_rows_equal(
        rows, [(row[0], rank, *row[1:]) for rank, row in enumerate(matches[:20], 1)]
    )


@checks(plans.price_by_block_score)
def test_median_prices(rows, world):
    expected = []
    for offer, examples in group_examples_by_offer(world).items():
        offer_median = statistics.median(price for *_, price in examples)
        for score_pair, group in group_by_key(
            examples, lambda example: example[1]
        ).items():
            median = statistics.median(price for *_, price in group)
            expected.append(
                (offer, *score_pair, len(group), median, median / offer_median)
            )
    assert_rows_equal(rows, expected, tolerance=0)


@checks(plans.learn_score_weights)
def test_learned_weights_match_least_squares_fit(rows, world):
    expected = []
    for offer, examples in group_examples_by_offer(world).items():
        features = np.array([(1, *pair) for _, pair, _ in examples])
        target = np.log([price for *_, price in examples])
        coefficients, _, rank, _ = np.linalg.lstsq(features, target)
        rmse = np.sqrt(np.mean((features @ coefficients - target) ** 2))
        expected.append(
            (
                offer,
                len(examples),
                *((*coefficients, rmse) if rank == 3 else 4 * [None]),
            )
        )
    assert_rows_equal(rows, expected, tolerance=1e-7)


@checks(plans.predict_listing_prices)
def test_predictions_beat_median_baseline_on_holdout_set(rows, world):
    training, holdout = [], {}
    for listing, shape in zip(world["listings"], world.shapes("listings")):
        if (
            shape
            and listing["offer"] in ("rent", "sale")
            and is_positive_finite(listing["area_m2"])
            and listing["created_at"]
        ):
            if listing["created_at"] >= plans.TRAINING_ENDS:
                holdout[listing["listing_id"]] = listing
            elif is_positive_finite(listing["price"]):
                training.append(listing)
    assert_rows_equal(
        [list(row.values())[:3] for row in rows],
        [(key, r["offer"], r["price"]) for key, r in holdout.items()],
    )
    assert all(is_positive_finite(row["predicted_price"]) for row in rows)

    by_offer = group_by_key(training, lambda listing: listing["offer"])
    medians = {
        offer: statistics.median(r["price"] / r["area_m2"] for r in group)
        for offer, group in by_offer.items()
    }
    labelled = [row for row in rows if is_positive_finite(row["price"])]
    predictions = [
        (
            row["predicted_price"],
            medians[row["offer"]] * holdout[row["listing_id"]]["area_m2"],
        )
        for row in labelled
    ]
    model_error, baseline_error = np.abs(
        np.log(predictions) - np.log([[row["price"]] for row in labelled])
    ).mean(axis=0)
    assert model_error / baseline_error <= (
        0.85 if len(training) >= 3_000 else 0.95 if len(training) >= 300 else 1.5
    )
