SELECT r.context_id, s.context_id AS source_context_id, coalesce(s.main, r.main) AS main,
       coalesce(s.temp, r.temp) AS temp, coalesce(s.description, r.description) AS description
FROM context_weather r
LEFT JOIN context_weather s
       ON s.area_id = r.area_id AND NOT s.is_default
      AND s.ts >= r.ts - INTERVAL 3 HOUR AND (s.ts, s.context_id) <= (r.ts, r.context_id)
QUALIFY row_number() OVER (PARTITION BY r.context_id ORDER BY s.ts DESC, s.context_id DESC) = 1
