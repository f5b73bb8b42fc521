WITH readings AS (
    SELECT * FROM context_weather QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY context_id DESC) = 1
)
SELECT request_id, context_id, coalesce(w.main, 'Unknown') AS main,
       regexp_replace(coalesce(w.temp + 0, 0)::VARCHAR, '\.0$', '') || '°C' AS temp_label,
       coalesce(array_to_string([upper(run[1]) || lower(run[2:])
                                 FOR run IN regexp_extract_all(coalesce(description, 'Offline'), '\pL+|\PL+')], ''), '') AS title,
       CASE WHEN contains(w.main, 'Rain') THEN 'INDOOR MODE' ELSE 'OUTDOOR MODE' END AS area_mode,
       CASE WHEN contains(w.main, 'Rain') THEN 'Waspada' ELSE 'Aman' END AS status
FROM distinct_requests r ASOF LEFT JOIN readings w ON r.area_id = w.area_id AND r.ts >= w.ts
