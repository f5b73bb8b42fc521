SELECT area_id,
       (row_number() OVER (PARTITION BY area_id ORDER BY score DESC, kategori, nama_tempat, lat, lon))::INTEGER AS position,
       kategori, nama_tempat, lat, lon, score, fetched_at,
       fetched_at < (SELECT max(e.fetched_at) FROM map_elements e WHERE e.area_id = s.area_id) AS is_stale
FROM download_scores s
WHERE fetched_at = (SELECT max(v.fetched_at) FROM valid_places v WHERE v.area_id = s.area_id)
QUALIFY position <= 300
