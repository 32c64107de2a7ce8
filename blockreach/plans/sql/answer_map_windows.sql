-- Every edge against every window. A shape shows if an edge meets the window, or if it surrounds a corner.
WITH shapes AS (
    SELECT {layer: 'blocks', feature_id: fid} AS id, rings AS parts, false AS is_in_degrees FROM city_blocks
    UNION SELECT {layer: 'stops', feature_id: stop_id}, [[[lon, lat]]], true FROM bus_stops
    UNION SELECT {layer: 'parks', feature_id: park_id}, rings, true FROM parks
    UNION SELECT {layer: 'routes', feature_id: route_id}, paths, true FROM bus_routes
),
-- include shared/vertices_in_metres
frames (window_no, xmin, ymin, xmax, ymax) AS (
    VALUES (1, 1001500, 1001500, 1002500, 1002500), (2, 1002000, 1002000, 1005000, 1004000),
           (3, 1006000, 1006500, 1008000, 1007500), (4, 1015000, 1015500, 1018000, 1017500)
),
edges AS (
    SELECT
        id, x, y, id.layer IN ('blocks', 'parks') AS solid,
        coalesce(lead(x) OVER along, if(solid, first_value(x) OVER along, x)) AS x2,
        coalesce(lead(y) OVER along, if(solid, first_value(y) OVER along, y)) AS y2
    FROM vertices
    WINDOW along AS (PARTITION BY id, part_no ORDER BY vertex_no)
),
tested AS (
    SELECT *, [(x2 - x) * (corner[2] - y) - (y2 - y) * (corner[1] - x)
               FOR corner IN [[xmin, ymin], [xmin, ymax], [xmax, ymin], [xmax, ymax]]] AS sides
    FROM edges, frames
)
SELECT
    window_no, id.layer AS layer, id.feature_id AS feature_id,
    bool_and(x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax) AS wholly_inside
FROM tested
GROUP BY window_no, id
HAVING bool_or(least(x, x2) <= xmax AND greatest(x, x2) >= xmin AND least(y, y2) <= ymax AND greatest(y, y2) >= ymin
               AND list_min(sides) <= 0 AND list_max(sides) >= 0)
    OR count_if(solid AND (y > ymin) != (y2 > ymin) AND (sides[1] > 0) = (y2 > ymin)) % 2 = 1
