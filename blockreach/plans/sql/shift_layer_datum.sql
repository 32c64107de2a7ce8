-- The bounds of every block in the old survey's grid. Its centre is taken to come back unchanged.
WITH
-- include shared/blocks_in_degrees
grid (axis, inverse_flattening, origin_lat, origin_lon, map_scale, false_origin) AS (
    VALUES (6378388e0, 297e0, 4e0, -75e0, 0.9996e0, 2e6)
),
geocentric AS (
    SELECT
        id, x, y,
        (1 - 1 / 298.257222101e0) ^ 2 AS squash,
        6378137 / sqrt(1 - (1 - squash) * sin(lat) ^ 2) AS reach,
        reach * cos(lat) * cos(lon) AS px, reach * cos(lat) * sin(lon) AS py, reach * squash * sin(lat) AS pz
    FROM block_vertices
),
-- The latitude of a point at height 0 is corrected twice for the height that it has.
shifted AS (
    SELECT
        id, x, y,
        -221.9e0 + 1.0000022e0 * (px - 2.2e-6 * pz + 13.6e-6 * py) AS qx,
        -274.1e0 + 1.0000022e0 * (py - 13.6e-6 * px - 13.6e-6 * pz) AS qy,
        397.6e0 + 1.0000022e0 * (pz + 13.6e-6 * py + 2.2e-6 * px) AS qz,
        1 - (1 - 1 / inverse_flattening) ^ 2 AS e2,
        sqrt(qx ^ 2 + qy ^ 2) AS outward,
        atan2(qz, (1 - e2) * outward) AS guess,
        atan2(qz + e2 * axis * sin(guess) / sqrt(1 - e2 * sin(guess) ^ 2), outward) AS better,
        atan2(qz + e2 * axis * sin(better) / sqrt(1 - e2 * sin(better) ^ 2), outward) AS best
    FROM geocentric, grid
),
in_degrees AS (SELECT id AS fid, x, y, degrees(atan2(qy, qx)) AS lon, degrees(best) AS lat FROM shifted),
-- include shared/on_grid
measured AS (
    SELECT
        fid, CAST(count(*) AS INTEGER) AS vertex_count,
        min(east) AS xmin, min(north) AS ymin, max(east) AS xmax, max(north) AS ymax,
        (min(x) + max(x)) / 2 AS centre_x, (min(y) + max(y)) / 2 AS centre_y
    FROM on_grid
    GROUP BY fid
)
SELECT fid, mancodigo, measured.* EXCLUDE (fid) FROM city_blocks LEFT JOIN measured USING (fid)
