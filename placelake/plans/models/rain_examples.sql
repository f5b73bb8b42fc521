-- The readings that a rain forecast is made for, with their outcome and their side of the split.
SELECT context_id, contains(lead(w.main) OVER in_order, 'Rain') AS rain_next,
       lead(ts) OVER in_order > (SELECT max(ts) FROM run_contexts) - INTERVAL 7 DAY AS is_held_out
FROM context_weather w
WHERE NOT is_default
WINDOW in_order AS (PARTITION BY area_id ORDER BY ts, context_id)
QUALIFY lead(ts) OVER in_order <= ts + INTERVAL 60 MINUTE
