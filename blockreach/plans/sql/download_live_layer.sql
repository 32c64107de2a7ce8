-- How each download ends if the nth request for a planned page gets its nth saved reply, up to three times.
WITH downloads AS (
    SELECT *, CASE WHEN json_type(try_cast(count_body AS JSON), '$.count') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(try_cast(count_body AS JSON) ->> '$.count' AS BIGINT) END AS expected
    FROM layer_downloads
),
planned AS (
    SELECT download_id, unnest(range(0, expected, page_size)) AS result_offset
    FROM downloads
    WHERE expected > 0 AND page_size > 0
),
first_good AS (
    FROM (SELECT *, row_number() OVER (PARTITION BY download_id, result_offset ORDER BY page_id) AS turn
          FROM layer_pages)
    WHERE turn <= 3 AND http_status = 200 AND json_type(try_cast(page_body AS JSON), '$.features') = 'ARRAY'
    QUALIFY turn = min(turn) OVER (PARTITION BY download_id, result_offset)
),
asked AS (
    SELECT *, bool_or(turn IS NULL) OVER (PARTITION BY download_id) AS failed
    FROM planned LEFT JOIN first_good USING (download_id, result_offset)
),
chosen AS (SELECT download_id, page_id, page_body FROM asked WHERE NOT failed),
-- include shared/page_features
received AS (
    SELECT download_id, failed, sum(coalesce(turn, 3)) AS tries, sum(json_array_length(page_body, '$.features')) AS got
    FROM asked
    GROUP BY download_id, failed
),
kept AS (
    SELECT download_id, count(DISTINCT id) AS usable, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
    FROM features JOIN vertices USING (id)
    GROUP BY download_id
)
SELECT
    download_id, layer, expected,
    CAST(coalesce(tries, 0) AS BIGINT) AS attempts, CAST(coalesce(got, 0) AS BIGINT) AS features,
    CASE WHEN expected IS NULL THEN 'no_count'
         WHEN failed THEN 'failed'
         WHEN coalesce(got, 0) < expected THEN 'short'
         ELSE 'done' END AS outcome,
    coalesce(usable, 0) AS stored_features, xmin, ymin, xmax, ymax
FROM downloads LEFT JOIN received USING (download_id) LEFT JOIN kept USING (download_id)
