-- The ranking for each accepted request under its own weights.
WITH figures AS (
    SELECT
        line_no, mancodigo,
        try_cast(regexp_extract(COLUMNS('^(sitp_score|parques_score)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
asked AS (
    SELECT DISTINCT
        request_id, coalesce(top_n, 10) AS n, coalesce(w_sitp, 1) AS stop_weight, coalesce(w_parques, 1) AS park_weight
    FROM api_requests
    WHERE endpoint = 'top' AND n BETWEEN 1 AND 100 AND isfinite(stop_weight) AND isfinite(park_weight)
),
totals AS (
    SELECT request_id, n, line_no, mancodigo, sitp_score * stop_weight + parques_score * park_weight + 0 AS total_score
    FROM asked, figures
)
SELECT request_id, CAST(row_number() OVER best_first AS INTEGER) AS place, line_no, mancodigo, total_score
FROM totals
WINDOW best_first AS (PARTITION BY request_id ORDER BY total_score DESC NULLS LAST, mancodigo NULLS LAST, line_no)
QUALIFY place <= n
