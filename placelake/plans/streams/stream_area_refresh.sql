SELECT r.*, coalesce(n, 0) AS jumlah
FROM area_recommendations r
LEFT JOIN (SELECT area_id, archetype, count(*) AS n FROM survey_answers GROUP BY ALL) USING (area_id, archetype)
