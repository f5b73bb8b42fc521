SELECT kategori, nama_tempat, lat, lon, count(*) AS score
FROM valid_places
GROUP BY ALL
