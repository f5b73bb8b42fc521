SELECT floor(lat * 100)::INTEGER AS cell_lat, floor(lon * 100)::INTEGER AS cell_lon, archetype,
       count(*) AS n_places, count(*) FILTER (is_indoor) AS n_indoor, sum(score)::BIGINT AS total_score,
       arg_min(nama_tempat, position) AS top_nama_tempat
FROM places_on_globe JOIN affinities USING (kategori)
GROUP BY ALL
