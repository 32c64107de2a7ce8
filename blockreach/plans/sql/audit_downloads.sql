-- Each download with what came back and a verdict on whether that is complete.
WITH replies AS (
    SELECT *, (http_status = 200 AND json_type(try_cast(page_body AS JSON), '$.features') = 'ARRAY') IS TRUE AS good
    FROM layer_pages
),
downloads AS (
    SELECT *, CASE WHEN json_type(try_cast(count_body AS JSON), '$.count') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(try_cast(count_body AS JSON) ->> '$.count' AS BIGINT) END AS expected
    FROM layer_downloads
),
chosen AS (
    SELECT download_id, arg_max(page_body, page_id) AS body FROM replies WHERE good GROUP BY download_id, result_offset
),
entries AS (
    SELECT download_id, feature ->> '$.attributes.OBJECTID' AS object_id
    FROM (SELECT download_id, unnest(json_extract(body, '$.features[*]')) AS feature FROM chosen)
),
counted AS (
    SELECT
        download_id, layer, expected,
        (SELECT count(*) FROM chosen WHERE download_id = d.download_id) AS pages,
        (SELECT count(*) FROM replies WHERE download_id = d.download_id AND NOT good) AS failed_replies,
        (SELECT count(*) FROM entries WHERE download_id = d.download_id) AS features,
        (SELECT count(object_id) - count(DISTINCT object_id) FROM entries WHERE download_id = d.download_id)
            AS repeated_features
    FROM downloads AS d
)
SELECT
    *,
    CASE WHEN expected IS NULL THEN 'no_count'
         WHEN features < expected THEN 'short'
         WHEN features > expected THEN 'long'
         WHEN repeated_features > 0 THEN 'repeats'
         ELSE 'complete' END AS verdict
FROM counted
