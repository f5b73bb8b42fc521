WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM distinct_requests
    WHERE session_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY ts) AS visit FROM marked
)
SELECT session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_requests, count(archetype) AS n_choices
FROM numbered
GROUP BY session_id, visit
