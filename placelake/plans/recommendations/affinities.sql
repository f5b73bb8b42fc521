-- The map categories that each archetype likes.
SELECT archetype, unnest(categories) AS kategori FROM (VALUES
    ('Active', ['park', 'playground', 'recreation_ground']),
    ('Creative', ['arts_centre', 'gallery', 'museum', 'cafe']),
    ('Healing', ['park', 'garden', 'river_bank', 'viewpoint']),
    ('Intellectual', ['library', 'university', 'book_store', 'school']),
    ('Religius', ['place_of_worship', 'mosque']),
    ('Social Butterfly', ['cafe', 'food_court', 'restaurant', 'fast_food']),
    ('Sporty', ['gym', 'park', 'stadium', 'sports_centre']),
    ('Techie', ['electronics', 'computer_shop', 'cafe', 'coworking_space'])
) AS listed(archetype, categories)
