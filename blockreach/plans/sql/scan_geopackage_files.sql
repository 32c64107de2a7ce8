-- The bounds of the coded blocks with 40 dwellings or more outside district 00001.
WITH shapes AS (SELECT fid AS id, rings AS parts, false AS is_in_degrees FROM city_blocks),
-- include shared/usable_vertices
boxes AS (SELECT id AS fid, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax FROM usable GROUP BY id)
SELECT fid, mancodigo, dwellings, 3116 AS srid, xmin, ymin, xmax, ymax
FROM city_blocks LEFT JOIN boxes USING (fid)
WHERE dwellings >= 40 AND district_code != '00001' AND mancodigo IS NOT NULL
