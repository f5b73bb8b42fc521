-- All places of each area with their number in the area's place order.
SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY score DESC, kategori, nama_tempat, lat, lon) AS position
FROM (SELECT area_id, kategori, nama_tempat, lat, lon, count(*) AS score FROM valid_places GROUP BY ALL)
