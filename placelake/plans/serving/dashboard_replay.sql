WITH lengths AS (
    SELECT context_id, archetype, least(count(*), 5)::INTEGER AS n FROM replayed_candidates GROUP BY ALL
), menus AS (
    SELECT context_id, list(archetype ORDER BY display_order) AS options FROM lengths JOIN archetypes USING (archetype) GROUP BY ALL
), last_runs AS (
    SELECT area_id, ts, max(context_id) AS context_id FROM run_contexts GROUP BY ALL
), views AS (
    SELECT r.*, context_id, coalesce(options, (SELECT list(archetype ORDER BY display_order) FROM archetypes)) AS options
    FROM (SELECT DISTINCT * FROM pick_requests) r
    ASOF LEFT JOIN last_runs l ON l.area_id = r.area_id AND l.ts <= r.ts
    LEFT JOIN menus USING (context_id)
), histories AS (
    -- Each earlier request of the session as a list: its choice, then its options.
    SELECT *, list([archetype] || options) OVER (
               PARTITION BY session_id, CASE WHEN session_id IS NULL THEN request_id END
               ORDER BY ts, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM views
), settled AS (
    SELECT request_id, context_id, options,
           coalesce(archetype, list_reduce([['Sporty']] || coalesce(earlier, []), lambda shown, seen: [
               CASE WHEN list_contains(seen[2:], coalesce(seen[1], shown[1])) THEN coalesce(seen[1], shown[1]) ELSE seen[2] END
           ])[1]) AS wanted
    FROM histories
), shown AS (
    SELECT *, CASE WHEN list_contains(options, wanted) THEN wanted ELSE options[1] END AS archetype FROM settled
)
SELECT request_id, context_id, len(options)::INTEGER AS n_options, wanted, archetype, coalesce(n, 0) AS n_picks
FROM shown LEFT JOIN lengths USING (context_id, archetype)
