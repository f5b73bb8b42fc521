WITH nearest AS (
    SELECT o.position, i.kategori, i.nama_tempat, i.lat, i.lon,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(i.lat - o.lat) / 2), 2)
               + cos(radians(o.lat)) * cos(radians(i.lat)) * pow(sin(radians(i.lon - o.lon) / 2), 2)))) AS distance_m
    FROM places_on_globe o JOIN places_on_globe i ON i.lat BETWEEN o.lat - 0.005 AND o.lat + 0.005
    WHERE i.is_indoor AND NOT o.is_indoor AND distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY o.position ORDER BY distance_m, i.position) = 1
)
SELECT o.kategori, o.nama_tempat, o.lat, o.lon,
       n.kategori AS indoor_kategori, n.nama_tempat AS indoor_nama_tempat, n.lat AS indoor_lat, n.lon AS indoor_lon,
       distance_m
FROM places_on_globe o LEFT JOIN nearest n USING (position)
WHERE NOT o.is_indoor
