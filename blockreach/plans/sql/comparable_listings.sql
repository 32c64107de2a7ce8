-- Every listing against every other with its offer.
WITH shapes AS (
    SELECT listing_id AS id, [[[lon, lat]]] AS parts, true AS is_in_degrees, offer, price / area_m2 AS price_m2
    FROM listings
    WHERE offer IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(area_m2) AND area_m2 > 0
),
-- include shared/vertices_in_metres
homes AS (FROM shapes JOIN vertices USING (id)),
nearest AS (
    SELECT own.id, other.id AS other_id, other.price_m2, (own.x - other.x) ^ 2 + (own.y - other.y) ^ 2 AS apart
    FROM homes AS own JOIN homes AS other ON own.offer = other.offer AND own.id != other.id
    WHERE apart <= 640000
    QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY apart, other.id) <= 10
),
compared AS (
    SELECT id, list(other_id ORDER BY apart, other_id) AS ids, median(price_m2) AS middle FROM nearest GROUP BY id
)
SELECT
    id AS listing_id, price_m2, coalesce(ids, []) AS comparable_ids, middle AS median_price_m2,
    price_m2 / middle AS relative_price
FROM homes LEFT JOIN compared USING (id)
