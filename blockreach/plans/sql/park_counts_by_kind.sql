-- Every block with its park rows by kind.
-- include shared/block_counts
SELECT
    fid,
    count(*) FILTER (kind = 'pocket') AS pocket_count,
    count(*) FILTER (kind = 'local') AS local_count,
    count(*) FILTER (kind = 'zonal') AS zonal_count,
    count(*) FILTER (kind = 'linear') AS linear_count,
    count(*) FILTER (kind = 'regional') AS regional_count,
    count(park_id) FILTER (named IS NOT TRUE) AS other_count,
    count(park_id) AS park_count,
    CAST(count(DISTINCT kind) FILTER (named) AS INTEGER) AS variety
FROM city_blocks LEFT JOIN (
    SELECT
        fid, park_id, lower(trim(park_kind, ' ')) AS kind,
        kind IN ('pocket', 'local', 'zonal', 'linear', 'regional') AS named
    FROM near JOIN parks ON layer = 'parks' AND id = park_id
) USING (fid)
GROUP BY fid
