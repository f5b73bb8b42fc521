SELECT context_id, local_date, archetype, nama_tempat, lat, lon, kategori, score, metode,
       pesan_strategi, warna_border, rank_urutan
FROM context_time_rules
JOIN context_weather w USING (context_id)
JOIN slot_lists USING (day_category, local_hour)
JOIN advice_texts ON gets_wet = (contains(w.main, 'Rain') AND NOT is_indoor)
