SELECT t.response_id, archetype, t.area_id, s.value AS timestamp, g.value AS gender, t.value AS ciri_fisik, h.value AS habitat
FROM archetypes
JOIN response_cells t ON t.cell = prefix || '_fisik_cowo'
LEFT JOIN response_cells h ON h.response_id = t.response_id AND h.cell = prefix || '_lokasi'
LEFT JOIN response_cells s ON s.response_id = t.response_id AND s.cell = 'timestamp'
LEFT JOIN response_cells g ON g.response_id = t.response_id AND g.cell = 'gender'
