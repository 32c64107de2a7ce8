-- The bounds of every block in degrees and in Web Mercator. Its centre is taken to come back unchanged.
WITH
-- include shared/blocks_in_degrees
converted AS (
    SELECT id AS fid, 4686 AS stored_srid, x, y, degrees(lon) AS east, degrees(lat) AS north FROM block_vertices
    UNION ALL SELECT id, 3857, x, y, 6378137 * lon, 6378137 * ln(tan(pi() / 4 + lat / 2)) FROM block_vertices
)
SELECT
    fid, stored_srid, mancodigo, CAST(nullif(count(x), 0) AS INTEGER) AS vertex_count,
    min(east) AS xmin, min(north) AS ymin, max(east) AS xmax, max(north) AS ymax,
    (min(x) + max(x)) / 2 AS centre_x, (min(y) + max(y)) / 2 AS centre_y
FROM (SELECT *, unnest([4686, 3857]) AS stored_srid FROM city_blocks) LEFT JOIN converted USING (fid, stored_srid)
GROUP BY fid, stored_srid, mancodigo
