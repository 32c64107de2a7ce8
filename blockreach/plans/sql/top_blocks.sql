-- The ten best master rows by the sum of their stored scores.
WITH figures AS (
    SELECT
        line_no, mancodigo,
        try_cast(regexp_extract(COLUMNS('^(sitp_count|sitp_score|parques_count|parques_score)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
totals AS (SELECT *, sitp_score + parques_score AS total_score FROM figures)
SELECT
    CAST(row_number() OVER (ORDER BY total_score DESC NULLS LAST, mancodigo NULLS LAST, line_no) AS INTEGER) AS place,
    mancodigo, sitp_count, sitp_score, parques_count, parques_score, total_score
FROM totals
QUALIFY place <= 10
