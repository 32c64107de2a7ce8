-- Five columns of every listing, and the public address of its cover.
SELECT
    listing_id, title, offer, price, cover_path,
    'https://media.example.test/storage/v1/object/public/listing-images/' || nullif(cover_path, '') AS cover_url
FROM listings
