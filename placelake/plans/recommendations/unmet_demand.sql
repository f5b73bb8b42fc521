SELECT r.area_id, wanted, count(*) AS n_requests,
       count(*) FILTER (metode = 'Personalized') AS n_personalized,
       count(*) FILTER (metode = 'Global Top (Fallback)') AS n_fallback,
       count(*) FILTER (metode IS NULL) AS n_unmet,
       n_unmet / n_requests AS unmet_share
FROM distinct_requests r
JOIN local_moments m USING (ts)
LEFT JOIN area_slot_lists l
       ON l.area_id = r.area_id AND l.archetype = wanted AND l.day_category = m.day_category
      AND l.local_hour = m.local_hour AND rank_urutan = 1
GROUP BY r.area_id, wanted
