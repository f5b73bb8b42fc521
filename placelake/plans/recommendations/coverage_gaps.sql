WITH wishes AS (
    SELECT day_category, local_hour, archetype, kategori
    FROM slot_rules JOIN rule_categories USING (rule_id) JOIN affinities USING (kategori)
), stock AS (
    SELECT area_id, kategori, min(position) AS best FROM ordered_area_places GROUP BY ALL
), slots AS (
    SELECT area_id, archetype, m.archetype IS NULL AS is_surveyed,
           CASE WHEN NOT is_surveyed OR min(best) <= 300 THEN 'served' WHEN rule_id IS NULL THEN 'no_rule'
                WHEN count(kategori) = 0 THEN 'not_allowed' WHEN count(best) > 0 THEN 'cut' ELSE 'no_place' END AS cause
    FROM (SELECT DISTINCT area_id FROM stock) JOIN archetypes ON true JOIN slot_rules ON true
    LEFT JOIN missing_archetypes m USING (area_id, archetype)
    LEFT JOIN wishes USING (day_category, local_hour, archetype)
    LEFT JOIN stock USING (area_id, kategori)
    GROUP BY area_id, archetype, is_surveyed, day_category, local_hour, rule_id
)
SELECT area_id, archetype, is_surveyed,
       count_if(cause = 'served')::INTEGER AS hours_served,
       count_if(cause = 'no_rule')::INTEGER AS hours_no_rule,
       count_if(cause = 'not_allowed')::INTEGER AS hours_not_allowed,
       count_if(cause = 'cut')::INTEGER AS hours_cut,
       count_if(cause = 'no_place')::INTEGER AS hours_no_place
FROM slots
GROUP BY ALL
