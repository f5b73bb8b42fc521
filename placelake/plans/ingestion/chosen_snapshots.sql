-- The best usable snapshot of each file, with its JSON if it is a complete object.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS document
FROM (SELECT *, try(decode(content)) AS text FROM landed_files)
WHERE octet_length(content) > 0
  AND (origin <> 'download' OR status = 200 AND (source <> 'places' OR len(json_keys(document)) > 0))
QUALIFY row_number() OVER (
    PARTITION BY source, path ORDER BY origin = 'download' DESC, origin = 'bundled' DESC, landed_at DESC, file_id DESC
) = 1
