-- All places with their number in place order.
SELECT row_number() OVER (ORDER BY score DESC, kategori, nama_tempat, lat, lon) AS position, *
FROM place_scores
