-- Scores from true counts, and their shift from the scores under the at-least-1 rule.
-- include shared/block_counts
SELECT
    fid,
    plain.sitp_count, plain.sitp_score, plain.sitp_score - padded.sitp_score AS sitp_shift,
    plain.parques_count, plain.parques_score, plain.parques_score - padded.parques_score AS parques_shift
FROM scored_blocks AS plain JOIN scored_blocks AS padded USING (fid)
WHERE plain.no_match = 0 AND padded.no_match = 1
