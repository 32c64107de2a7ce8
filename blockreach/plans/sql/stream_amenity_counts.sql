-- Every block with its numbers of distinct stops and parks.
-- include shared/block_counts
SELECT fid, count(*) FILTER (layer = 'stops') AS stop_count, count(*) FILTER (layer = 'parks') AS park_count
FROM city_blocks LEFT JOIN near USING (fid)
GROUP BY fid
