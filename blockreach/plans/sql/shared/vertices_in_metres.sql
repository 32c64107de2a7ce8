-- include shared/usable_vertices
in_degrees AS (SELECT id, part_no, vertex_no, x AS lon, y AS lat FROM usable WHERE is_in_degrees),
grid (axis, inverse_flattening, origin_lat, origin_lon, map_scale, false_origin) AS (
    VALUES (6378137e0, 298.257222101e0, 4.596200416667e0, -74.077507916667e0, 1e0, 1e6)
),
-- include shared/on_grid
vertices AS (
    SELECT id, part_no, vertex_no, x, y FROM usable WHERE NOT is_in_degrees
    UNION ALL SELECT id, part_no, vertex_no, east, north FROM on_grid
),
