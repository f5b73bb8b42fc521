SELECT archetype, (row_number() OVER (PARTITION BY archetype ORDER BY count(*) DESC, trait))::INTEGER AS rank,
       trait, count(*) AS n_answers, count(*) / total AS share
FROM answer_traits
GROUP BY archetype, trait, total
QUALIFY rank <= 10
