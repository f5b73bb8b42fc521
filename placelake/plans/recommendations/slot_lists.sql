-- The ranked lists of each slot of the week over the whole input, with equal scores in place order.
WITH personalized AS (
    SELECT day_category, local_hour, archetype, p.*, 'Personalized' AS metode
    FROM slot_rules JOIN rule_categories USING (rule_id) JOIN affinities USING (kategori) JOIN gold_locations p USING (kategori)
    WHERE archetype IN (SELECT archetype FROM gold_features)
), fallback AS (
    SELECT day_category, local_hour, archetype, p.*, 'Global Top (Fallback)' AS metode
    FROM slot_rules JOIN gold_locations p ON position <= 20 JOIN archetypes ON true
    WHERE archetype NOT IN (SELECT archetype FROM gold_features)
)
SELECT *, kategori IN (SELECT kategori FROM indoor_categories) AS is_indoor,
       row_number() OVER (PARTITION BY day_category, local_hour, archetype ORDER BY position) AS rank_urutan
FROM (FROM personalized UNION ALL BY NAME FROM fallback)
QUALIFY rank_urutan <= 10
