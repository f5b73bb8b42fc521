SELECT area_id, context_id, archetype, nama_tempat, lat, lon, kategori, score, metode,
       pesan_strategi, warna_border, rank_urutan
FROM area_weather w
JOIN context_time_rules USING (context_id)
JOIN area_slot_lists USING (area_id, day_category, local_hour)
JOIN advice_texts ON gets_wet = (contains(w.main, 'Rain') AND NOT is_indoor)
