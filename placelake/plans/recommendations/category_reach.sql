SELECT *, n_in_top > 0 AND n_archetypes > 0 AND hours_allowed > 0 AS is_reachable
FROM (
    SELECT kategori, count(*) AS n_places, sum(score)::BIGINT AS total_score, count_if(position <= 300)::INTEGER AS n_in_top,
           (SELECT count(*)::INTEGER FROM affinities a WHERE a.kategori = p.kategori) AS n_archetypes,
           kategori IN (SELECT kategori FROM label_dictionary) AS has_label,
           (SELECT count(*)::INTEGER FROM slot_rules JOIN rule_categories c USING (rule_id)
            WHERE c.kategori = p.kategori) AS hours_allowed
    FROM ordered_places p
    GROUP BY kategori
)
