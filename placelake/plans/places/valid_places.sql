SELECT element_id, element_type, area_id, fetched_at, nama_tempat, kategori, lat, lon
FROM described_elements
WHERE is_valid
