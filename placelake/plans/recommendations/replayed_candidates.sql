-- Every candidate of every past run, from the download and the answers on hand then, numbered in place order.
WITH download_places AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, fetched_at ORDER BY score DESC, kategori, nama_tempat, lat, lon) AS position
    FROM download_scores
    QUALIFY position <= 300
), first_answers AS (
    SELECT area_id, archetype, min(try_strptime(timestamp, ['%m/%d/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S'])) - INTERVAL 8 HOUR AS since
    FROM survey_answers
    WHERE regexp_full_match(timestamp, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d|\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d')
    GROUP BY ALL
), supplied AS (
    SELECT context_id, r.area_id, ts, fetched_at
    FROM run_contexts r
    ASOF JOIN (SELECT DISTINCT area_id, fetched_at FROM download_places) d ON d.area_id = r.area_id AND fetched_at <= ts
), asked AS (
    SELECT s.*, a.archetype, rule_id, coalesce(since <= ts, false) AS is_surveyed
    FROM supplied s JOIN local_moments USING (ts) JOIN archetypes a ON true
    LEFT JOIN first_answers f ON f.area_id = s.area_id AND f.archetype = a.archetype
), offered AS (
    SELECT context_id, archetype, p.*, 'Personalized' AS metode
    FROM asked JOIN affinities USING (archetype) JOIN rule_categories USING (rule_id, kategori)
    JOIN download_places p USING (area_id, fetched_at, kategori)
    WHERE is_surveyed
    UNION ALL
    SELECT context_id, archetype, p.*, 'Global Top (Fallback)'
    FROM asked JOIN download_places p USING (area_id, fetched_at)
    WHERE NOT is_surveyed AND position <= 20
)
SELECT *, row_number() OVER (PARTITION BY context_id, archetype ORDER BY position) AS rank_urutan FROM offered
