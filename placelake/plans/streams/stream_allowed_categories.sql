SELECT context_id, kategori, rule_id FROM context_time_rules JOIN rule_categories USING (rule_id)
