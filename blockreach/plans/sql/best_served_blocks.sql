-- The ten best blocks by the sum of their fresh stop and park scores.
-- include shared/block_counts
SELECT
    CAST(row_number() OVER (ORDER BY sitp_score + parques_score DESC, mancodigo NULLS LAST, fid) AS INTEGER) AS place,
    mancodigo, CAST(COLUMNS('^(sitp|parques)_') AS DOUBLE), CAST(sitp_score + parques_score AS DOUBLE) AS total_score
FROM scored_blocks
WHERE no_match = 1
QUALIFY place <= 10
