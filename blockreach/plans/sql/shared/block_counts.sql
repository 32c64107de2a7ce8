-- Common table expressions for the queries that count amenities within 800 m of blocks.
WITH delivered AS (
    SELECT 'blocks' AS layer, fid AS id, rings AS parts FROM city_blocks
    UNION ALL SELECT 'stops', stop_id, [[[lon, lat]]] FROM bus_stops
    UNION ALL SELECT 'parks', park_id, rings FROM parks
),
shapes AS (SELECT layer, id, any_value(parts) AS parts, count(*) AS copies FROM delivered GROUP BY layer, id),
listed AS (
    SELECT layer, id, part_no, generate_subscripts(part, 1) AS vertex_no, unnest(part) AS vertex
    FROM (SELECT layer, id, generate_subscripts(parts, 1) AS part_no, unnest(parts) AS part
          FROM shapes
          WHERE list_min([coalesce(len(part), 0) FOR part IN parts]) > 0)
),
usable AS (
    SELECT layer, id, part_no, vertex_no, vertex[1] AS x, vertex[2] AS y
    FROM listed
    QUALIFY bool_and((CASE WHEN layer = 'blocks' THEN x BETWEEN -500000 AND 2500000 AND y BETWEEN -500000 AND 2500000
                           ELSE x BETWEEN -84 AND -64 AND y BETWEEN -6 AND 16 END) IS TRUE)
            OVER (PARTITION BY layer, id)
    UNION ALL SELECT 'origin', 0, 1, 1, -74.077507916667, 4.596200416667
),
-- Transverse Mercator on GRS80, by the Krüger series to third order.
on_sphere AS (
    SELECT
        *,
        1 / (2 * 298.257222101 - 1) AS n,
        2 * sqrt(n) / (1 + n) AS e,
        sinh(atanh(sin(radians(y))) - e * atanh(e * sin(radians(y)))) AS t,
        atan2(t, cos(radians(x + 74.077507916667))) AS xi,
        atanh(sin(radians(x + 74.077507916667)) / sqrt(1 + t * t)) AS eta,
        6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16, 13 * n ^ 2 / 48 - 3 * n ^ 3 / 5, 61 * n ^ 3 / 240] AS alpha
    FROM usable
    WHERE layer != 'blocks'
),
on_plane AS (
    SELECT
        layer, id, part_no, vertex_no,
        radius * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3]])) AS east,
        radius * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3]])) AS north
    FROM on_sphere
),
vertices AS (
    SELECT * FROM usable WHERE layer = 'blocks'
    UNION ALL
    SELECT layer, id, part_no, vertex_no, 1e6 + east, 1e6 + north - (SELECT north FROM on_plane WHERE layer = 'origin')
    FROM on_plane
),
edges AS (
    SELECT
        layer, id, part_no, vertex_no, x, y,
        coalesce(lead(x) OVER ring, first_value(x) OVER ring) AS x2,
        coalesce(lead(y) OVER ring, first_value(y) OVER ring) AS y2,
        x2 - x AS dx, y2 - y AS dy, greatest(dx * dx + dy * dy, 1e-30) AS squared_length
    FROM vertices
    WINDOW ring AS (PARTITION BY layer, id, part_no ORDER BY vertex_no)
),
boxes AS (SELECT layer, id, min(x) AS west, min(y) AS south, max(x) AS east, max(y) AS north FROM edges GROUP BY ALL),
-- Every block edge a against every edge b of each amenity whose box is in reach.
edge_pairs AS (
    SELECT
        a.id AS fid, b.layer, b.id,
        least(greatest(((a.x - b.x) * b.dx + (a.y - b.y) * b.dy) / b.squared_length, 0), 1) AS along_b,
        least(greatest(((b.x - a.x) * a.dx + (b.y - a.y) * a.dy) / a.squared_length, 0), 1) AS along_a,
        b.dx * (a.y - b.y) - b.dy * (a.x - b.x) AS side_of_b,
        a.dx * (b.y - a.y) - a.dy * (b.x - a.x) AS side_of_a,
        (b.x + along_b * b.dx - a.x) ^ 2 + (b.y + along_b * b.dy - a.y) ^ 2 <= 640000
            OR (a.x + along_a * a.dx - b.x) ^ 2 + (a.y + along_a * a.dy - b.y) ^ 2 <= 640000 AS close,
        side_of_b * (b.dx * (a.y2 - b.y) - b.dy * (a.x2 - b.x)) < 0
            AND side_of_a * (a.dx * (b.y2 - a.y) - a.dy * (b.x2 - a.x)) < 0 AS crossing,
        CASE WHEN a.vertex_no = 1 AND (b.y > a.y) != (b.y2 > a.y) AND side_of_b * b.dy > 0 THEN a.part_no END AS ray_a,
        CASE WHEN b.vertex_no = 1 AND (a.y > b.y) != (a.y2 > b.y) AND side_of_a * a.dy > 0 THEN b.part_no END AS ray_b
    FROM boxes AS block
    JOIN boxes AS amenity
      ON block.west <= amenity.east + 800 AND block.east >= amenity.west - 800
     AND block.south <= amenity.north + 800 AND block.north >= amenity.south - 800
    JOIN edges AS a ON a.layer = block.layer AND a.id = block.id
    JOIN edges AS b ON b.layer = amenity.layer AND b.id = amenity.id
    WHERE block.layer = 'blocks' AND amenity.layer IN ('stops', 'parks')
),
-- A part whose ray crosses the other shape an odd number of times lies inside it.
near AS (
    SELECT fid, layer, id
    FROM edge_pairs
    GROUP BY ALL
    HAVING bool_or(close OR crossing)
        OR list_max([times % 2 FOR times IN map_values(histogram(ray_a))]) = 1
        OR list_max([times % 2 FOR times IN map_values(histogram(ray_b))]) = 1
),
block_counts AS (
    SELECT
        city_blocks.* EXCLUDE (rings),
        CAST(coalesce(sum(copies) FILTER (layer = 'stops'), 0) AS BIGINT) AS stops,
        CAST(coalesce(sum(copies) FILTER (layer = 'parks'), 0) AS BIGINT) AS parks
    FROM city_blocks LEFT JOIN (near JOIN shapes USING (layer, id)) USING (fid)
    GROUP BY ALL
),
-- Counts summed by code, with a row that has no match counting 1 or 0, and their scores.
code_counts AS (
    SELECT
        fid, mancodigo, layer, no_match,
        CAST(sum(if(mancodigo IS NULL, 0, greatest(matches, no_match))) OVER (PARTITION BY mancodigo, layer, no_match)
             AS BIGINT) AS total
    FROM (UNPIVOT block_counts ON stops, parks INTO NAME layer VALUE matches), (VALUES (0), (1)) AS rules (no_match)
),
code_scores AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY layer, no_match) AS n,
        count(*) OVER (PARTITION BY layer, no_match, total) AS ties,
        2 * rank() OVER (PARTITION BY layer, no_match ORDER BY total) + ties - 1 AS twice_rank,
        CAST(if(ties = n, 1, (5 * twice_rank + 2 * n - 1) // (2 * n)) AS INTEGER) AS score
    FROM code_counts
),
scored_blocks AS (
    SELECT
        fid, s.mancodigo, no_match,
        s.total AS sitp_count, s.score AS sitp_score, p.total AS parques_count, p.score AS parques_score
    FROM code_scores AS s JOIN code_scores AS p USING (fid, no_match)
    WHERE s.layer = 'stops' AND p.layer = 'parks'
),
stored_rows AS (SELECT * FROM master_table QUALIFY line_no = min(line_no) OVER (PARTITION BY mancodigo))
