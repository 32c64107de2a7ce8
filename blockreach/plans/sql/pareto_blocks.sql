-- The master rows that no other row beats on stops, parks and schools at once.
WITH figures AS (
    SELECT
        line_no, mancodigo,
        try_cast(regexp_extract(COLUMNS('^(sitp_count|parques_count|school_count)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
),
complete AS (SELECT * FROM figures WHERE sitp_count + parques_count + school_count IS NOT NULL)
SELECT line_no, mancodigo, sitp_count, parques_count, school_count
FROM complete AS own
WHERE NOT EXISTS (
    SELECT 1
    FROM complete AS rival
    WHERE rival.sitp_count >= own.sitp_count
      AND rival.parques_count >= own.parques_count
      AND rival.school_count >= own.school_count
      AND (rival.sitp_count > own.sitp_count
           OR rival.parques_count > own.parques_count
           OR rival.school_count > own.school_count)
)
