SELECT archetype, kategori, nama_tempat, lat, lon, score, 'Personalized' AS metode
FROM place_scores JOIN affinities USING (kategori) JOIN gold_features USING (archetype)
