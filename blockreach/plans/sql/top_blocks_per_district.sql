-- The ten best block codes of each district, with stops weighing 2 and parks 0.5.
WITH figures AS (
    SELECT
        line_no, mancodigo,
        try_cast(regexp_extract(COLUMNS('^(sitp_score|parques_score)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
first_rows AS (
    SELECT *, sitp_score * 2 + parques_score * 0.5 AS total_score
    FROM figures
    QUALIFY line_no = min(line_no) OVER (PARTITION BY mancodigo)
)
SELECT
    district_code,
    CAST(row_number() OVER (PARTITION BY district_code ORDER BY total_score DESC, mancodigo) AS INTEGER) AS place,
    mancodigo, sitp_score, parques_score, total_score
FROM (SELECT DISTINCT district_code, mancodigo FROM city_blocks) JOIN first_rows USING (mancodigo)
WHERE total_score IS NOT NULL
QUALIFY place <= 10
