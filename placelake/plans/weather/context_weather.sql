WITH parsed AS (
    SELECT context_id, area_id, ts, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document,
           json_extract_string(document, '$.weather[0].main') AS sky,
           json_extract_string(document, '$.weather[0].description') AS words,
           CASE WHEN json_type(document, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(document, '$.main.temp')::DOUBLE END AS celsius,
           sky IS NULL OR words IS NULL OR celsius IS NULL AS is_default
    FROM run_contexts
)
SELECT context_id, area_id, ts,
       CASE WHEN is_default THEN 'Clouds' ELSE sky END AS main,
       CASE WHEN is_default THEN 29.5 ELSE celsius END AS temp,
       CASE WHEN is_default THEN 'berawan (default)' ELSE words END AS description,
       is_default, row_number() OVER (ORDER BY ts DESC, context_id DESC) = 1 AS is_current
FROM parsed
