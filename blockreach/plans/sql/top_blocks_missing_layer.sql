-- The hundred best master rows when the park columns are absent and stops weigh -1.5.
WITH figures AS (
    SELECT
        line_no, mancodigo,
        try_cast(regexp_extract(COLUMNS('^(sitp_count|sitp_score)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
totals AS (SELECT *, sitp_score * -1.5 + 0 AS total_score FROM figures WHERE sitp_count >= 0)
SELECT
    CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, mancodigo NULLS LAST, line_no) AS INTEGER) AS place,
    mancodigo, sitp_count, sitp_score,
    CAST(NULL AS DOUBLE) AS parques_count, CAST(0 AS DOUBLE) AS parques_score, total_score
FROM totals
QUALIFY place <= 100
