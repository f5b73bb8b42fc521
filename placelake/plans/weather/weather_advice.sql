SELECT area_id, kategori, nama_tempat, lat, lon, main, pesan_strategi, warna_border
FROM (
    SELECT p.*, coalesce(w.main, 'Clouds') AS main, kategori IN (SELECT kategori FROM indoor_categories) AS is_indoor
    FROM ordered_area_places p LEFT JOIN area_weather w USING (area_id)
)
JOIN advice_texts ON gets_wet = (contains(main, 'Rain') AND NOT is_indoor)
