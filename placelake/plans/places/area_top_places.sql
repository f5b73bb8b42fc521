SELECT area_id, position::INTEGER AS position, kategori, nama_tempat, lat, lon, score
FROM ordered_area_places
WHERE position <= 300
