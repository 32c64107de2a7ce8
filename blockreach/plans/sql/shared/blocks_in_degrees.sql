-- The vertices of the usable blocks with x and y, and with lon and lat in radians by the inverse Krüger series.
shapes AS (SELECT fid AS id, rings AS parts, false AS is_in_degrees FROM city_blocks),
-- include shared/usable_vertices
from_plane AS (
    SELECT
        id, x, y,
        1 / (2 * 298.257222101e0 - 1) AS n,
        6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        radians(4.596200416667e0) AS origin,
        origin - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(2 * origin) + 15 * n ^ 2 / 16 * sin(4 * origin)
            - 35 * n ^ 3 / 48 * sin(6 * origin) + (y - 1e6) / radius AS up,
        (x - 1e6) / radius AS across,
        [n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96, n ^ 2 / 48 + n ^ 3 / 15, 17 * n ^ 3 / 480] AS beta,
        [2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3, 7 * n ^ 2 / 3 - 8 * n ^ 3 / 5, 56 * n ^ 3 / 15] AS delta
    FROM usable
),
from_sphere AS (
    SELECT
        *,
        up - list_sum([beta[j] * sin(2 * j * up) * cosh(2 * j * across) FOR j IN [1, 2, 3]]) AS xi,
        across - list_sum([beta[j] * cos(2 * j * up) * sinh(2 * j * across) FOR j IN [1, 2, 3]]) AS eta
    FROM from_plane
),
block_vertices AS (
    SELECT
        id, x, y,
        radians(-74.077507916667e0) + atan2(sinh(eta), cos(xi)) AS lon,
        conformal + list_sum([delta[j] * sin(2 * j * conformal) FOR j IN [1, 2, 3]]) AS lat
    FROM (SELECT *, asin(sin(xi) / cosh(eta)) AS conformal FROM from_sphere)
),
