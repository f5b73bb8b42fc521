-- The everyday labels and the map categories that they stand for.
SELECT label, unnest(categories) AS kategori FROM (VALUES
    ('kampus', ['university', 'school', 'college']),
    ('perpustakaan', ['library']),
    ('toko buku', ['book_store']),
    ('museum', ['museum', 'arts_centre', 'gallery']),
    ('cafe', ['cafe', 'coffee_shop', 'restaurant', 'fast_food', 'food_court']),
    ('restoran', ['restaurant', 'fast_food', 'food_court']),
    ('mall', ['mall', 'department_store', 'shop', 'electronics', 'clothes']),
    ('taman kota', ['park', 'garden', 'playground', 'recreation_ground', 'viewpoint', 'river_bank']),
    ('tempat ibadah', ['place_of_worship', 'mosque']),
    ('gym', ['gym', 'sports_centre', 'stadium']),
    ('art gallery', ['arts_centre', 'gallery']),
    ('thrift shop', ['shop', 'clothes']),
    ('car free day', ['park', 'street']),
    ('hotel', ['hotel']),
    ('rumah', ['residential']),
    ('kost', ['residential'])
) AS listed(label, categories)
