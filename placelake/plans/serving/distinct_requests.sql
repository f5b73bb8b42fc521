-- Each request once, with its choice and the archetype that it wants.
SELECT *, CASE WHEN choice IN (SELECT archetype FROM archetypes) THEN choice ELSE 'unknown' END AS wanted
FROM (SELECT DISTINCT *, coalesce(archetype, 'Sporty') AS choice FROM pick_requests)
