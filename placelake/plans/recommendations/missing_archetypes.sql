SELECT area_id, archetype FROM (SELECT DISTINCT area_id FROM map_elements) JOIN archetypes ON true
EXCEPT
SELECT area_id, archetype FROM survey_answers
