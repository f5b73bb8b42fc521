SELECT context_id, local_date, local_hour, day_name, holiday_name, m.day_category, rule_id, phase_name
FROM run_contexts JOIN local_moments m USING (ts) LEFT JOIN time_rules USING (rule_id)
