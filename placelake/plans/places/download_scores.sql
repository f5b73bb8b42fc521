-- The places of each download, scored within it.
SELECT area_id, fetched_at, kategori, nama_tempat, lat, lon, count(*) AS score
FROM valid_places
GROUP BY ALL
