WITH named AS (
    SELECT DISTINCT archetype, response_id, kategori
    FROM (SELECT archetype, response_id, unnest(string_split(replace(habitat, '"', ''), ',')) AS piece FROM survey_answers)
    JOIN label_dictionary ON label = lower(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
), pairs AS (
    SELECT archetype, kategori, count(response_id) AS n_answers, bool_or(a.kategori IS NOT NULL) AS is_builtin
    FROM named FULL JOIN affinities a USING (archetype, kategori)
    GROUP BY ALL
), totals AS (
    SELECT archetype, count(DISTINCT response_id) AS total FROM named GROUP BY ALL
)
SELECT archetype, kategori, n_answers, n_answers / total AS share, is_builtin
FROM pairs LEFT JOIN totals USING (archetype)
