WITH days AS (
    SELECT archetype,
           CASE WHEN regexp_full_match(timestamp, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d|\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d')
                THEN strftime(try_strptime(timestamp, ['%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']), '%Y-%m-%d') END AS dated,
           count(*) AS jumlah
    FROM survey_answers
    GROUP BY ALL
)
SELECT archetype, coalesce(dated, 'unknown') AS day, jumlah,
       (SELECT sum(e.jumlah)::BIGINT FROM days e WHERE e.archetype = d.archetype AND e.dated <= d.dated) AS running_jumlah
FROM days d
