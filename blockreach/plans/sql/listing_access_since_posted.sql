-- For every listing and every stop, the stop's state when the listing was posted and its last state.
WITH states AS (
    SELECT *, row_number() OVER (ORDER BY since, edit_id, stop_id) AS turn
    FROM (SELECT stop_id, TIMESTAMPTZ '-infinity' AS since, 0 AS edit_id, lon, lat FROM bus_stops
          UNION
          SELECT stop_id, edited_at, edit_id, if(edit_kind = 'upsert', lon, NULL), lat FROM stop_edits
          WHERE stop_id IS NOT NULL AND edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete'))
),
shapes AS (
    SELECT 'state ' || turn AS id, [[[lon, lat]]] AS parts, true AS is_in_degrees FROM states
    UNION ALL SELECT 'listing ' || listing_id, [[[lon, lat]]], true FROM listings
),
-- include shared/vertices_in_metres
homes AS (FROM listings JOIN vertices ON id = 'listing ' || listing_id WHERE created_at IS NOT NULL),
pairs AS (
    SELECT
        listing_id, stop_id, turn, since <= created_at AS by_then,
        ((homes.x - stops.x) ^ 2 + (homes.y - stops.y) ^ 2 <= 640000) IS TRUE AS near
    FROM homes, (FROM states LEFT JOIN vertices ON id = 'state ' || turn) AS stops
),
seen AS (
    SELECT listing_id, coalesce(arg_max(near, turn) FILTER (by_then), false) AS was, arg_max(near, turn) AS remains
    FROM pairs
    GROUP BY listing_id, stop_id
)
SELECT
    listing_id, count(*) FILTER (was) AS stops_then, count(*) FILTER (remains) AS stops_now,
    count(*) FILTER (was AND NOT remains) AS stops_lost, count(*) FILTER (remains AND NOT was) AS stops_gained
FROM homes LEFT JOIN seen USING (listing_id)
GROUP BY listing_id
