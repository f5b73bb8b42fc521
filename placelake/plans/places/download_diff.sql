WITH compared AS (
    SELECT area_id, fetched_at, lag(fetched_at) OVER (PARTITION BY area_id ORDER BY fetched_at) AS previous
    FROM (SELECT DISTINCT area_id, fetched_at FROM map_elements)
    QUALIFY previous IS NOT NULL
), earlier AS (
    SELECT c.area_id, c.fetched_at, kategori, nama_tempat, lat, lon, score
    FROM compared c JOIN download_scores s ON s.area_id = c.area_id AND s.fetched_at = c.previous
), later AS (
    SELECT s.* FROM compared c JOIN download_scores s ON s.area_id = c.area_id AND s.fetched_at = c.fetched_at
)
SELECT area_id, fetched_at, kategori, nama_tempat, lat, lon,
       coalesce(earlier.score, 0) AS old_score,
       coalesce(later.score, 0) AS new_score,
       CASE WHEN old_score = 0 THEN 'added' WHEN new_score = 0 THEN 'removed' ELSE 'rescored' END AS change
FROM earlier FULL JOIN later USING (area_id, fetched_at, kategori, nama_tempat, lat, lon)
WHERE old_score <> new_score
