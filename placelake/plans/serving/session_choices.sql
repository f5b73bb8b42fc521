WITH remembered AS (
    SELECT request_id, session_id, row_number() OVER in_session AS step,
           coalesce(last_value(archetype IGNORE NULLS) OVER in_session, 'Sporty') AS archetype
    FROM distinct_requests
    WINDOW in_session AS (PARTITION BY session_id, CASE WHEN session_id IS NULL THEN request_id END ORDER BY ts, request_id)
)
SELECT *, step > 1 AND archetype <> lag(archetype) OVER (PARTITION BY session_id ORDER BY step) AS is_switch
FROM remembered
