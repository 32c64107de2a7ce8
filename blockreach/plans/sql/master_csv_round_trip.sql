-- The master table with empty text as null, figures as numbers and a count of the cells that are neither.
WITH figures AS (
    SELECT
        line_no,
        try_cast(regexp_extract(COLUMNS('^(school_count|sitp_count|sitp_score|parques_count|parques_score)$'),
                                '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DOUBLE)
    FROM master_table
)
SELECT
    line_no, nullif(mancodigo, '') AS mancodigo, nullif(note, '') AS note,
    f.school_count, f.sitp_count, f.sitp_score, f.parques_count, f.parques_score,
    CAST(list_count([nullif(cell, '') FOR cell IN
                     [m.school_count, m.sitp_count, m.sitp_score, m.parques_count, m.parques_score]])
         - list_count([f.school_count, f.sitp_count, f.sitp_score, f.parques_count, f.parques_score])
         AS INTEGER) AS bad_cells
FROM master_table AS m JOIN figures AS f USING (line_no)
