WITH files AS (
    SELECT try(decode(content)) AS text, CASE WHEN json_valid(text) THEN json_extract(text, '$[*]') END AS items
    FROM bundled_files
    WHERE source = 'holidays'
), entries AS (
    SELECT date AS written, name FROM holidays
    UNION ALL
    SELECT json_extract_string(item, '$.date'), json_extract_string(item, '$.name')
    FROM (SELECT unnest(items) AS item FROM files WHERE list_bool_and([json_type(i) = 'OBJECT' FOR i IN items]))
)
SELECT try_cast(written AS DATE) AS date, name
FROM entries
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d') AND date IS NOT NULL AND name IS NOT NULL
