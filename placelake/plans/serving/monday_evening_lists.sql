-- The lists of the example instant, with equal scores in place order.
SELECT archetype, rank_urutan, kategori, nama_tempat, lat, lon, score, metode
FROM local_moments JOIN slot_lists USING (day_category, local_hour)
WHERE ts = TIMESTAMP '2024-01-08 10:00:00'
