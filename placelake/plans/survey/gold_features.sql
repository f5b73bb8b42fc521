SELECT archetype, count(*) AS jumlah, (row_number() OVER (ORDER BY count(*) DESC, archetype))::INTEGER AS position
FROM survey_answers
GROUP BY archetype
