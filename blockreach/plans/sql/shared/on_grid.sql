-- From in_degrees, with lon and lat, and one row of grid: on_grid, which adds east and north by the Krüger series.
on_sphere AS (
    SELECT
        *,
        1 / (2 * inverse_flattening - 1) AS n,
        2 * sqrt(n) / (1 + n) AS e,
        sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t,
        atan(sinh(atanh(sin(radians(origin_lat))) - e * atanh(e * sin(radians(origin_lat))))) AS origin_xi,
        atan2(t, cos(radians(lon - origin_lon))) AS xi,
        atanh(sin(radians(lon - origin_lon)) / sqrt(1 + t * t)) AS eta,
        map_scale * axis / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
        [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16, 13 * n ^ 2 / 48 - 3 * n ^ 3 / 5, 61 * n ^ 3 / 240] AS alpha
    FROM in_degrees, grid
),
on_grid AS (
    SELECT
        *,
        false_origin + radius * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3]]))
            AS east,
        false_origin + radius * (xi - origin_xi
            + list_sum([alpha[j] * (sin(2 * j * xi) * cosh(2 * j * eta) - sin(2 * j * origin_xi)) FOR j IN [1, 2, 3]]))
            AS north
    FROM on_sphere
),
