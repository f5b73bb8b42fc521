WITH gaps AS (
    SELECT context_id, lead(context_id) OVER in_order AS next_context_id, area_id,
           ts AS gap_start, lead(ts) OVER in_order AS gap_end
    FROM run_contexts
    WINDOW in_order AS (PARTITION BY area_id ORDER BY ts, context_id)
    QUALIFY gap_end > gap_start + INTERVAL 60 MINUTE
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM distinct_requests r WHERE r.area_id = g.area_id AND gap_start < ts AND ts < gap_end) AS n_requests
FROM gaps g
