SELECT area_id, fetched_at,
       count(*) AS n_rows,
       count(*) FILTER (nama_tempat IS NULL) AS n_no_name,
       count(*) FILTER (nama_tempat IS NOT NULL AND NOT is_valid) AS n_no_coordinates,
       count(*) FILTER (is_valid) AS n_valid,
       count(*) FILTER (is_valid AND from_center) AS n_from_center,
       count(*) FILTER (is_valid AND kategori = 'other') AS n_other,
       count(*) FILTER (is_valid AND (abs(lat) > 90 OR abs(lon) > 180)) AS n_off_globe,
       count(*) - count(DISTINCT (element_type, element_id)) AS n_repeated
FROM described_elements
GROUP BY ALL
