SELECT area_id, archetype, row_number() OVER (PARTITION BY area_id, archetype ORDER BY position) AS rank_urutan,
       kategori, nama_tempat, lat, lon, score, position AS area_position, position > 300 AS is_hidden
FROM ordered_area_places JOIN affinities USING (kategori)
QUALIFY rank_urutan <= 10
