-- The ranked lists of each area and slot of the week, with equal scores in place order.
WITH personalized AS (
    SELECT day_category, local_hour, archetype, p.*, 'Personalized' AS metode
    FROM slot_rules JOIN rule_categories USING (rule_id) JOIN affinities USING (kategori) JOIN area_top_places p USING (kategori)
    SEMI JOIN survey_answers USING (area_id, archetype)
), fallback AS (
    SELECT day_category, local_hour, f.* FROM slot_rules JOIN fallback_candidates f ON true
)
SELECT *, kategori IN (SELECT kategori FROM indoor_categories) AS is_indoor,
       row_number() OVER (PARTITION BY area_id, day_category, local_hour, archetype ORDER BY position) AS rank_urutan
FROM (FROM personalized UNION ALL BY NAME FROM fallback)
QUALIFY rank_urutan <= 10
