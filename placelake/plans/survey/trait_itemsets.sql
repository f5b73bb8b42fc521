WITH RECURSIVE subsets AS (
    SELECT archetype, response_id, total, trait AS traits, trait AS greatest_trait, 1 AS n_traits FROM answer_traits
    UNION ALL
    SELECT archetype, response_id, s.total, traits || ',' || trait, trait, n_traits + 1
    FROM subsets s JOIN answer_traits USING (archetype, response_id)
    WHERE trait > greatest_trait AND n_traits < 4
)
SELECT archetype, traits, n_traits, count(*) AS n_answers, count(*) / total AS support
FROM subsets
WHERE n_traits > 1
GROUP BY archetype, traits, n_traits, total
HAVING count(*) >= 2 AND count(*) * 100 >= total
