SELECT day_category, local_hour, archetype, rank_urutan, kategori, nama_tempat, lat, lon, score, metode
FROM slot_lists
