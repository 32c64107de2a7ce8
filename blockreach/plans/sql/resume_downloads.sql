-- The planned pages of each download that have no good reply yet.
WITH replies AS (
    SELECT *, (http_status = 200 AND json_type(try_cast(page_body AS JSON), '$.features') = 'ARRAY') IS TRUE AS good
    FROM layer_pages
),
downloads AS (
    SELECT *, CASE WHEN json_type(try_cast(count_body AS JSON), '$.count') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(try_cast(count_body AS JSON) ->> '$.count' AS BIGINT) END AS expected
    FROM layer_downloads
),
planned AS (
    SELECT *, unnest(range(0, expected, page_size)) AS result_offset FROM downloads WHERE expected > 0 AND page_size > 0
)
SELECT
    download_id, result_offset, rtrim(layer_url, '/') || '/query' AS query_url, where_clause,
    least(page_size, expected - result_offset) AS expected_features, count(page_id) AS attempts
FROM planned LEFT JOIN replies USING (download_id, result_offset)
GROUP BY ALL
HAVING count(*) FILTER (good) = 0
