SELECT kategori, nama_tempat, lat, lon, count(*) AS score, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM valid_places
GROUP BY ALL
