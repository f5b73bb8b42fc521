-- The reading of each area's newest run.
SELECT area_id, context_id, ts, main, temp, description, is_default
FROM context_weather
QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY ts DESC, context_id DESC) = 1
