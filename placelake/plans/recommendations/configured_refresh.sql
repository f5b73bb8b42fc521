WITH own_labels AS (
    SELECT label, kategori FROM label_dictionary WHERE label != 'cafe'
    UNION VALUES ('cafe', 'cafe'), ('cafe', 'bakery'), ('pasar malam', 'marketplace'), ('pasar malam', 'food_court')
), own_affinities AS (
    SELECT archetype, kategori FROM affinities WHERE archetype != 'Social Butterfly'
    UNION SELECT 'Social Butterfly', unnest(['bakery', 'hotel', 'marketplace', 'restaurant'])
), own_indoor AS (
    SELECT kategori FROM indoor_categories WHERE kategori != 'cafe' UNION VALUES ('bakery'), ('hotel')
), moments AS (
    SELECT area_id, timezone('Australia/Adelaide', timezone('UTC', ts)) AS clock,
           CASE WHEN clock::DATE::VARCHAR IN (SELECT date FROM holidays) THEN 'Minggu'
                ELSE ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(clock)] END AS day_category,
           hour(clock) AS local_hour
    FROM area_weather
), allowed AS (
    SELECT area_id, kategori
    FROM moments JOIN slot_rules USING (day_category, local_hour)
    JOIN (SELECT rule_id, unnest(string_split(replace(rekomendasi_prioritas, '"', ''), ',')) AS piece FROM time_rules) USING (rule_id)
    JOIN own_labels ON label = lower(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
), personalized AS (
    SELECT archetype, p.*, 'Personalized' AS metode
    FROM area_top_places p JOIN own_affinities USING (kategori)
    SEMI JOIN allowed USING (area_id, kategori)
    SEMI JOIN survey_answers USING (area_id, archetype)
), ranked AS (
    SELECT *, kategori IN (SELECT kategori FROM own_indoor) AS is_indoor,
           row_number() OVER (PARTITION BY area_id, archetype ORDER BY position) AS rank_urutan
    FROM (FROM personalized UNION ALL BY NAME FROM fallback_candidates)
    QUALIFY rank_urutan <= 10
)
SELECT area_id, context_id, archetype, nama_tempat, lat, lon, kategori, score, metode,
       pesan_strategi, warna_border, rank_urutan
FROM area_weather w JOIN ranked USING (area_id)
JOIN advice_texts ON gets_wet = (contains(w.main, 'Rain') AND NOT is_indoor)
