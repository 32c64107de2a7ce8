-- Each priced listing's percentile and score by price per square metre, within its offer.
WITH prices AS (
    SELECT listing_id, offer, price / area_m2 AS price_m2
    FROM listings
    WHERE price > 0 AND isfinite(price) AND area_m2 > 0 AND isfinite(area_m2)
),
ranked AS (
    SELECT
        *,
        2 * rank() OVER (PARTITION BY offer ORDER BY price_m2) + count(*) OVER (PARTITION BY offer, price_m2) - 1
            AS twice_rank,
        count(*) OVER (PARTITION BY offer) AS n,
        min(price_m2) OVER (PARTITION BY offer) = max(price_m2) OVER (PARTITION BY offer) AS all_equal
    FROM prices
)
SELECT
    listing_id, offer, price_m2,
    twice_rank / (2 * n) AS pct_rank,
    CAST(CASE WHEN all_equal THEN 1 ELSE (5 * twice_rank + 2 * n - 1) // (2 * n) END AS INTEGER) AS score
FROM ranked
