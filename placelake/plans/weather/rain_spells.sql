WITH marked AS (
    SELECT *, contains(w.main, 'Rain') AS rainy,
           lag(contains(w.main, 'Rain')) OVER in_order AND ts - lag(ts) OVER in_order <= INTERVAL 60 MINUTE AS continues
    FROM context_weather w
    WHERE NOT is_default
    WINDOW in_order AS (PARTITION BY area_id ORDER BY ts, context_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY area_id ORDER BY ts, context_id) AS spell
    FROM marked
    WHERE rainy
)
SELECT first(context_id ORDER BY ts, context_id) AS first_context_id, area_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n_readings, min(n.temp) AS min_temp
FROM numbered n
GROUP BY area_id, spell
