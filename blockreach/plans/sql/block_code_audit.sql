-- The block codes that are malformed, repeated or known on one side only.
WITH in_blocks AS (
    SELECT mancodigo, count(*) AS block_rows, count(DISTINCT rings) AS shapes FROM city_blocks GROUP BY mancodigo
),
in_master AS (
    SELECT
        mancodigo, count(*) AS master_rows,
        count(DISTINCT [school_count, note, sitp_count, sitp_score, parques_count, parques_score]) AS master_versions
    FROM master_table
    GROUP BY mancodigo
),
codes AS (
    SELECT
        coalesce(b.mancodigo, m.mancodigo) AS mancodigo,
        coalesce(regexp_full_match(coalesce(b.mancodigo, m.mancodigo), '[0-9]{10}'), false) AS well_formed,
        coalesce(block_rows, 0) AS block_rows, coalesce(shapes, 0) AS shapes,
        coalesce(master_rows, 0) AS master_rows, coalesce(master_versions, 0) AS master_versions
    FROM in_blocks AS b FULL JOIN in_master AS m ON b.mancodigo IS NOT DISTINCT FROM m.mancodigo
)
SELECT * FROM codes WHERE NOT well_formed OR block_rows != 1 OR master_rows != 1
