-- One row per response and cell that has a value.
SELECT response_id, area_id, cell, value
FROM survey_responses UNPIVOT (value FOR cell IN (COLUMNS(* EXCLUDE (response_id, area_id))))
WHERE value NOT IN (SELECT unnest(tokens) FROM null_tokens)
