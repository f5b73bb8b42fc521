SELECT a.archetype AS archetype_a, b.archetype AS archetype_b, fa.jumlah AS n_a, fb.jumlah AS n_b, count(*) AS n_both,
       n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(*) FROM survey_responses) / (n_a * n_b) AS lift
FROM survey_answers a
JOIN survey_answers b ON a.response_id = b.response_id AND a.archetype < b.archetype
JOIN gold_features fa ON fa.archetype = a.archetype
JOIN gold_features fb ON fb.archetype = b.archetype
GROUP BY 1, 2, 3, 4
