SELECT element_type, element_id, version, area_id, fetched_at,
       CASE WHEN is_valid THEN nama_tempat END AS nama_tempat,
       CASE WHEN is_valid THEN kategori END AS kategori,
       CASE WHEN is_valid THEN lat END AS lat,
       CASE WHEN is_valid THEN lon END AS lon
FROM described_elements
QUALIFY row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC, fetched_at DESC, area_id) = 1
