SELECT request_id, r.archetype AS requested,
       coalesce(o.archetype, (SELECT archetype FROM archetype_options WHERE position = 1)) AS archetype,
       coalesce(o.position, 1) AS option_position,
       CASE WHEN o.archetype IS NULL THEN 'replaced' WHEN r.archetype IS NULL THEN 'default' ELSE 'chosen' END AS outcome
FROM distinct_requests r LEFT JOIN archetype_options o ON o.archetype = choice
