SELECT *, jumlah / sum(jumlah) OVER (PARTITION BY archetype) AS share
FROM (
    SELECT archetype,
           coalesce(nullif(lower(regexp_replace(gender, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), ''), 'unknown') AS gender,
           count(*) AS jumlah, count(habitat) AS n_with_habitat
    FROM survey_answers
    GROUP BY ALL
)
