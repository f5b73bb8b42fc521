-- The 168 slots of the week, each with its matching rules and the one in force.
SELECT d.day_category, h.local_hour::INTEGER AS local_hour, count(rule_id)::INTEGER AS n_matching, min(rule_id) AS rule_id
FROM unnest(['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu']) AS d(day_category)
JOIN range(24) AS h(local_hour) ON true
LEFT JOIN time_rules r ON r.day_category = d.day_category AND start_hour <= h.local_hour AND h.local_hour < end_hour
GROUP BY ALL
