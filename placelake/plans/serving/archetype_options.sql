SELECT (row_number() OVER (ORDER BY display_order))::INTEGER AS position, archetype
FROM archetypes
WHERE archetype IN (SELECT archetype FROM monday_evening_lists) OR NOT EXISTS (FROM monday_evening_lists)
