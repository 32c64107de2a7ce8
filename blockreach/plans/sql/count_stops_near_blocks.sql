-- Every block's attributes with its stop count, summed by code.
-- include shared/block_counts
SELECT fid, city_blocks.mancodigo, district_code, sector_code, dwellings, sitp_count
FROM city_blocks JOIN scored_blocks USING (fid)
WHERE no_match = 1
