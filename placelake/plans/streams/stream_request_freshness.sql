SELECT request_id, context_id, (epoch_us(r.ts) - epoch_us(c.ts)) // 1000000 AS age_seconds, context_id IS NULL AS is_stale
FROM distinct_requests r
LEFT JOIN run_contexts c ON c.area_id = r.area_id AND c.ts BETWEEN r.ts - INTERVAL 60 MINUTE AND r.ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.ts DESC, context_id DESC) = 1
