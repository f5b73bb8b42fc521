SELECT area_id, archetype, position, kategori, nama_tempat, lat, lon, score, 'Global Top (Fallback)' AS metode
FROM missing_archetypes JOIN area_top_places USING (area_id)
WHERE position <= 20
