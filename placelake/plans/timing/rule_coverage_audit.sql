SELECT day_category, local_hour, n_matching, rule_id, coalesce(c.n, 0)::INTEGER AS n_categories,
       CASE WHEN n_matching = 0 THEN 'gap' WHEN n_categories = 0 THEN 'empty'
            WHEN n_matching > 1 THEN 'overlap' ELSE 'ok' END AS verdict,
       coalesce(r.n, 0) AS n_runs
FROM slot_rules
LEFT JOIN (SELECT rule_id, count(*) AS n FROM rule_categories GROUP BY ALL) c USING (rule_id)
LEFT JOIN (SELECT day_category, local_hour, count(*) AS n FROM context_time_rules GROUP BY ALL) r USING (day_category, local_hour)
