-- The archetypes in display order, with the prefixes of their survey columns.
SELECT * FROM (VALUES
    (1, 'Active', 'active'), (2, 'Creative', 'creative'), (3, 'Healing', 'active'), (4, 'Intellectual', 'intel'),
    (5, 'Religius', 'relig'), (6, 'Social Butterfly', 'social'), (7, 'Sporty', 'sporty'), (8, 'Techie', 'techie')
) AS listed(display_order, archetype, prefix)
