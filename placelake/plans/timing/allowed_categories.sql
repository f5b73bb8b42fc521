SELECT context_id, kategori FROM context_time_rules JOIN rule_categories USING (rule_id)
