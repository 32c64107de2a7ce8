-- Every block with fresh counts and scores, and the added cells of its code's first stored row.
-- include shared/block_counts
SELECT
    fid, mancodigo, nullif(school_count, '') AS school_count, nullif(note, '') AS note,
    fresh.sitp_count, fresh.sitp_score, fresh.parques_count, fresh.parques_score
FROM scored_blocks AS fresh LEFT JOIN stored_rows USING (mancodigo)
WHERE no_match = 1
