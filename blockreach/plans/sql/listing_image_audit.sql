-- Each listing id with its image counts and the first thing that is wrong with its gallery.
WITH galleries AS (
    SELECT
        listing_id, count(*) AS images, list(image_path) AS paths,
        count(nullif(image_path, '')) AS named, count(DISTINCT nullif(image_path, '')) AS different
    FROM listing_images
    GROUP BY listing_id
)
SELECT
    coalesce(l.listing_id, g.listing_id) AS listing_id,
    coalesce(images, 0) AS image_count,
    coalesce(images - named, 0) AS blank_paths,
    coalesce(named - different, 0) AS repeated_paths,
    CASE WHEN l.listing_id IS NULL THEN 'orphan'
         WHEN images IS NULL THEN 'no_images'
         WHEN coalesce(cover_path, '') = '' THEN 'no_cover'
         WHEN NOT list_contains(paths, cover_path) THEN 'cover_not_in_gallery'
         ELSE 'ok' END AS verdict
FROM listings AS l FULL JOIN galleries AS g ON l.listing_id = g.listing_id
