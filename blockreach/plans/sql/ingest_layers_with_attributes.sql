-- Every cell of the stored features, under the type that holds all values of its attribute in its layer.
WITH chosen AS (
    SELECT layer, page_id, page_body
    FROM layer_pages JOIN layer_downloads USING (download_id)
    WHERE http_status = 200 AND json_type(try_cast(page_body AS JSON), '$.features') = 'ARRAY'
    QUALIFY page_id = max(page_id) OVER (PARTITION BY download_id, result_offset)
),
-- include shared/page_features
cells AS (
    SELECT layer, features.id, cell.key AS attribute_name, cell.value ->> '$' AS written,
        CASE WHEN cell.type = 'NULL' THEN NULL
             WHEN cell.type = 'BOOLEAN' THEN 'boolean'
             WHEN cell.type IN ('BIGINT', 'UBIGINT') AND try_cast(written AS BIGINT) IS NOT NULL THEN 'bigint'
             WHEN cell.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
             ELSE 'string' END AS kind
    FROM features, json_each(entry -> '$.attributes') AS cell
    WHERE json_type(entry, '$.attributes') = 'OBJECT'
),
typed AS (
    SELECT layer, attribute_name,
        CASE WHEN min(kind) = max(kind) THEN min(kind)
             WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
             ELSE 'string' END AS value_type
    FROM cells
    GROUP BY layer, attribute_name
),
centres AS (SELECT id, (min(x) + max(x)) / 2 AS centre_x, (min(y) + max(y)) / 2 AS centre_y FROM vertices GROUP BY id)
SELECT
    layer, page_id, feature_no, attribute_name, value_type,
    if(value_type = 'double', NULL, written) AS text_value,
    if(value_type = 'double', try_cast(written AS DOUBLE), NULL) AS number_value,
    centre_x, centre_y
FROM features JOIN typed USING (layer) LEFT JOIN cells USING (layer, id, attribute_name) LEFT JOIN centres USING (id)
WHERE centre_x IS NOT NULL OR coordinates = '[]'
