SELECT position::INTEGER AS position, kategori, nama_tempat, lat, lon, score
FROM ordered_places
WHERE position <= 300
