-- The distinct traits of each answer, with the total of answers that its archetype has.
SELECT DISTINCT archetype, response_id, total,
       lower(regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS trait
FROM (SELECT *, count(*) OVER (PARTITION BY archetype) AS total FROM survey_answers),
     unnest(string_split(ciri_fisik, ',')) AS pieces(piece)
WHERE trait <> ''
