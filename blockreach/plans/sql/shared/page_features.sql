-- From chosen, a table of good pages: their features, and the vertices of the usable shapes in metres.
entries AS (
    SELECT
        * EXCLUDE (page_body, listed),
        CAST(generate_subscripts(listed, 1) - 1 AS INTEGER) AS feature_no, unnest(listed) AS entry
    FROM (SELECT *, json_extract(try_cast(page_body AS JSON), '$.features[*]') AS listed FROM chosen)
),
features AS (
    SELECT
        *,
        [page_id, feature_no] AS id,
        CASE WHEN json_exists(entry, '$.geometry.x') AND json_exists(entry, '$.geometry.y')
                 THEN '[[[' || (entry -> '$.geometry.x') || ',' || (entry -> '$.geometry.y') || ']]]'
             WHEN json_exists(entry, '$.geometry.paths') THEN CAST(entry -> '$.geometry.paths' AS VARCHAR)
             ELSE CAST(entry -> '$.geometry.rings' AS VARCHAR) END AS coordinates
    FROM entries
),
shapes AS (
    SELECT
        id, true AS is_in_degrees,
        try_cast(json(regexp_replace(coordinates, '"(?:[^"\\]|\\.)*"|true|false', 'null', 'g')) AS DOUBLE[][][])
            AS parts
    FROM features
),
-- include shared/vertices_in_metres
