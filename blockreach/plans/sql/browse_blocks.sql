-- Rows 21 to 220 of the master rows with at least 10 stops and 5 parks.
WITH figures AS (
    SELECT
        line_no, mancodigo, school_count, note,
        try_cast(regexp_extract(COLUMNS('^(sitp_count|sitp_score|parques_count|parques_score)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
)
SELECT
    line_no, row_number() OVER (ORDER BY line_no) AS place, count(*) OVER () AS total,
    mancodigo, school_count, note, sitp_count, sitp_score, parques_count, parques_score
FROM figures
WHERE sitp_count >= 10 AND parques_count >= 5
QUALIFY place BETWEEN 21 AND 220
