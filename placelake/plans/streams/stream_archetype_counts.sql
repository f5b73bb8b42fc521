SELECT area_id, archetype, count(response_id) AS jumlah, jumlah = 0 AS needs_fallback
FROM (SELECT DISTINCT area_id FROM survey_responses) JOIN archetypes ON true
LEFT JOIN survey_answers USING (area_id, archetype)
GROUP BY area_id, archetype
