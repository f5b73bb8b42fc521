WITH lists AS (
    SELECT day_category, local_hour, archetype, list(position ORDER BY position) AS places FROM slot_lists GROUP BY ALL
)
SELECT local_date, a.archetype, holiday_name, count(*) AS n_runs,
       coalesce(sum(len(h.places)), 0)::BIGINT AS n_rows_holiday,
       coalesce(sum(len(o.places)), 0)::BIGINT AS n_rows_ordinary,
       count(*) FILTER (h.places IS DISTINCT FROM o.places) AS n_runs_changed
FROM context_time_rules c
JOIN archetypes a ON holiday_name IS NOT NULL
LEFT JOIN lists h ON h.archetype = a.archetype AND h.local_hour = c.local_hour AND h.day_category = c.day_category
LEFT JOIN lists o ON o.archetype = a.archetype AND o.local_hour = c.local_hour AND o.day_category = c.day_name
GROUP BY ALL
