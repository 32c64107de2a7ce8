-- The stops that exist once each stop's last valid edit is applied.
WITH valid AS (
    SELECT DISTINCT * FROM stop_edits
    WHERE stop_id IS NOT NULL AND edited_at IS NOT NULL AND edit_kind IN ('upsert', 'delete')
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY stop_id) AS edits
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT
    stop_id, stop_name,
    CASE WHEN edit_id IS NULL THEN stops.lon ELSE latest.lon END AS lon,
    CASE WHEN edit_id IS NULL THEN stops.lat ELSE latest.lat END AS lat,
    edit_id AS last_edit_id, coalesce(edits, 0) AS edits
FROM (SELECT DISTINCT * FROM bus_stops) AS stops FULL JOIN latest USING (stop_id)
WHERE edit_kind IS DISTINCT FROM 'delete'
