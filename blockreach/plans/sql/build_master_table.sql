-- Every block with its stop and park counts, summed by code, and their scores.
-- include shared/block_counts
SELECT * EXCLUDE (no_match) FROM scored_blocks WHERE no_match = 1
