-- The categories that shelter a visitor from rain.
SELECT unnest(['mall', 'cafe', 'library', 'museum', 'book_store', 'restaurant', 'fast_food',
               'food_court', 'shop', 'electronics', 'clothes', 'gym', 'mosque', 'place_of_worship']) AS kategori
