-- Timely views, late views and distinct visitors per listing and UTC day.
WITH views AS (
    SELECT DISTINCT
        request_id, visitor, lower(listing_id) AS listing_id,
        CAST(make_timestamp(epoch_us(requested_at)) AS DATE) AS view_day,
        epoch_us(logged_at) - epoch_us(requested_at) > 86400000000 AS late
    FROM api_requests
    WHERE endpoint = 'detail'
)
SELECT
    listing_id, view_day,
    count(*) FILTER (NOT late) AS timely_views,
    count(*) FILTER (late) AS late_views,
    count(DISTINCT visitor) FILTER (NOT late) AS visitors
FROM views
WHERE listing_id IN (SELECT listing_id FROM listings)
GROUP BY listing_id, view_day
