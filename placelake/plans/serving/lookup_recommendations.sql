WITH lists AS (
    SELECT archetype, rank_urutan, kategori, nama_tempat, lat, lon, score FROM monday_evening_lists
    UNION ALL
    SELECT 'Global', position, kategori, nama_tempat, lat, lon, score FROM gold_locations WHERE position <= 10
), asked AS (
    SELECT request_id, choice, choice NOT IN (SELECT archetype FROM lists) AS is_fallback FROM distinct_requests
)
SELECT request_id, rank_urutan, archetype, is_fallback, kategori, nama_tempat, lat, lon, score
FROM asked JOIN lists ON archetype = CASE WHEN is_fallback THEN 'Global' ELSE choice END
