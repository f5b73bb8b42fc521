-- The places whose coordinates are in range, and whether each is indoors.
SELECT *, kategori IN (SELECT kategori FROM indoor_categories) AS is_indoor
FROM ordered_places
WHERE abs(lat) <= 90 AND abs(lon) <= 180
