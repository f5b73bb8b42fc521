SELECT area_id, day_category, local_hour, archetype, kategori, nama_tempat, lat, lon, score, metode,
       (count(*) OVER (PARTITION BY area_id, day_category, local_hour, archetype))::INTEGER AS n_recommended
FROM area_slot_lists
QUALIFY rank_urutan = 1
