-- Percentiles and scores of the stored stop, park and school counts.
WITH figures AS (
    SELECT
        line_no,
        try_cast(regexp_extract(COLUMNS('^(sitp_count|parques_count|school_count)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
amounts AS (
    SELECT line_no, 'sitp' AS metric, coalesce(sitp_count, 0) AS amount FROM figures
    UNION ALL SELECT line_no, 'parques', coalesce(parques_count, 0) FROM figures
    UNION ALL SELECT line_no, 'school', coalesce(school_count, 0) FROM figures
),
ranked AS (
    SELECT
        *,
        2 * rank() OVER (PARTITION BY metric ORDER BY amount) + count(*) OVER (PARTITION BY metric, amount) - 1
            AS twice_rank,
        count(*) OVER (PARTITION BY metric) AS n,
        min(amount) OVER (PARTITION BY metric) = max(amount) OVER (PARTITION BY metric) AS all_equal
    FROM amounts
)
SELECT
    line_no, metric, amount,
    twice_rank / (2 * n) AS pct_rank,
    CAST(CASE WHEN all_equal THEN 1 ELSE (5 * twice_rank + 2 * n - 1) // (2 * n) END AS INTEGER) AS score
FROM ranked
