-- Each browse request with its total and the extent of its page.
WITH figures AS (
    SELECT
        line_no,
        try_cast(regexp_extract(COLUMNS('^(sitp_count|parques_count)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
asked AS (
    SELECT DISTINCT
        request_id, min_sitp, min_parques,
        coalesce(page_limit, 200) AS size, coalesce(page_offset, 0) AS skipped,
        size BETWEEN 1 AND 5000 AND skipped >= 0 AS accepted
    FROM api_requests
    WHERE endpoint = 'browse'
),
passing AS (
    SELECT
        request_id, line_no,
        row_number() OVER (PARTITION BY request_id ORDER BY line_no) - skipped BETWEEN 1 AND size AS on_page
    FROM asked JOIN figures
      ON (min_sitp IS NULL OR sitp_count >= min_sitp) AND (min_parques IS NULL OR parques_count >= min_parques)
    WHERE accepted
)
SELECT
    request_id, accepted,
    CASE WHEN accepted THEN count(line_no) END AS total,
    CASE WHEN accepted THEN CAST(count(*) FILTER (on_page) AS INTEGER) END AS row_count,
    min(line_no) FILTER (on_page) AS first_line_no,
    max(line_no) FILTER (on_page) AS last_line_no
FROM asked LEFT JOIN passing USING (request_id)
GROUP BY request_id, accepted
